SELECT payroll_date, branch_id,
    row_number() OVER (branch ORDER BY salary DESC, name)::INTEGER AS place, name, title, salary,
    sum(salary) OVER branch::DECIMAL(28, 2) AS branch_total
FROM fact_payroll_detail
WINDOW branch AS (PARTITION BY payroll_date, branch_id)
QUALIFY place <= 5
