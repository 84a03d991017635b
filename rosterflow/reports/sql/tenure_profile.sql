WITH served AS (
    SELECT payroll_date, f.division, salary,
        year(payroll_date) - year(hire_date)
            - (strftime(payroll_date, '%m%d') < strftime(hire_date, '%m%d'))::INTEGER AS service
    FROM fact_payroll_detail f
    JOIN dim_employee USING (name)
)
SELECT payroll_date, division,
    CASE
        WHEN service IS NULL THEN 'unknown'
        WHEN service NOT BETWEEN 0 AND 60 THEN 'implausible'
        WHEN service = 0 THEN 'under_1'
        WHEN service < 5 THEN '1_to_4'
        WHEN service < 10 THEN '5_to_9'
        WHEN service < 20 THEN '10_to_19'
        ELSE '20_plus'
    END AS band,
    count(*) AS headcount, sum(salary)::DECIMAL(28, 2) AS total_salary
FROM served
GROUP BY ALL
