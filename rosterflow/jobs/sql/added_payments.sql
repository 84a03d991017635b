WITH booked AS (
    SELECT name, payroll_date AS fecha
    FROM stored_payments
    JOIN stored_payrolls p ON p.id = payroll_id
    JOIN stored_employees e ON e.id = employee_id
)
SELECT l.name, l.fecha, sueldo_nominal AS salary
FROM counted_lines l
SEMI JOIN loaded_intervals h
    ON h.name = l.name AND l.fecha BETWEEN start_date AND coalesce(end_date, l.fecha)
ANTI JOIN booked b ON b.name = l.name AND b.fecha = l.fecha
