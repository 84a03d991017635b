SELECT source_file, source_row, e.id AS employee_id,
    count(h.id) OVER (PARTITION BY recency) AS covering,
    h.id AS history_id, h.department_position_id AS post_id, start_date,
    sueldo_nominal::DECIMAL(27, 2) - salary AS salary_change
FROM named_lines l
JOIN stored_employees e ON e.name = l.name
LEFT JOIN stored_history h
    ON h.employee_id = e.id AND fecha BETWEEN start_date AND coalesce(end_date, 'infinity')
QUALIFY row_number() OVER (PARTITION BY recency ORDER BY start_date DESC, h.id DESC) = 1
