SELECT payroll_date, f.title,
    count(*) FILTER (gender = 'F') AS women,
    count(*) FILTER (gender = 'M') AS men,
    count(*) FILTER (gender = 'N') AS gender_unknown,
    avg(salary) FILTER (gender = 'F') AS women_mean,
    avg(salary) FILTER (gender = 'M') AS men_mean,
    women_mean / men_mean AS pay_ratio
FROM fact_payroll_detail f
JOIN dim_employee USING (name)
WHERE salary > 0
GROUP BY payroll_date, f.title
