SELECT name, fecha,
    last(sueldo_nominal ORDER BY received_at, recency) AS salary,
    last(sueldo_nominal ORDER BY received_at, recency)
        FILTER (make_timestamp(epoch_us(received_at))::DATE - fecha <= 10) AS old_salary,
    CASE
        WHEN old_salary IS NULL THEN 'inserted'
        WHEN old_salary <> salary THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM named_lines
GROUP BY name, fecha
