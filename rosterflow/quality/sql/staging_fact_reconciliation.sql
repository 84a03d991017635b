SELECT fecha,
    CASE
        WHEN e.name IS NULL THEN 'no_employee'
        WHEN h.name IS NULL THEN 'no_interval'
        WHEN c.recency IS NULL THEN 'superseded'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS line_count, sum(sueldo_nominal)::DECIMAL(28, 2) AS total_salary
FROM named_lines l
LEFT JOIN dim_employee e ON e.name = l.name
LEFT JOIN position_history h
    ON h.name = l.name AND fecha BETWEEN start_date AND coalesce(end_date, 'infinity')
LEFT JOIN (SELECT recency FROM counted_lines) c ON c.recency = l.recency
GROUP BY fecha, outcome
