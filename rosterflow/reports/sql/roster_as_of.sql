WITH last_payments AS (
    SELECT name, max(payroll_date) AS last_paid, arg_max(salary, payroll_date) AS last_salary
    FROM fact_payroll_detail
    WHERE payroll_date <= DATE '2025-10-15'
    GROUP BY name
)
SELECT name, branch_id, division, department, title, start_date,
    (DATE '2025-10-15' - start_date)::INTEGER AS days_in_post, last_paid, last_salary,
    last_paid = (SELECT max(fecha) FROM staging_lines WHERE fecha <= DATE '2025-10-15')
        AS on_payroll
FROM position_history
LEFT JOIN last_payments USING (name)
WHERE DATE '2025-10-15' BETWEEN start_date AND coalesce(end_date, 'infinity')
