SELECT fecha AS payroll_date, l.name, start_date, branch_id, division, department, title,
    sueldo_nominal AS salary, 0::DECIMAL(18, 2) AS deductions
FROM counted_lines l
JOIN position_history h
    ON h.name = l.name AND fecha BETWEEN start_date AND coalesce(end_date, fecha)
