SELECT name, year(payroll_date)::INTEGER AS pay_year, count(*) AS payments,
    sum(if(quarter(payroll_date) = 1, salary, 0))::DECIMAL(28, 2) AS q1,
    sum(if(quarter(payroll_date) = 2, salary, 0))::DECIMAL(28, 2) AS q2,
    sum(if(quarter(payroll_date) = 3, salary, 0))::DECIMAL(28, 2) AS q3,
    sum(if(quarter(payroll_date) = 4, salary, 0))::DECIMAL(28, 2) AS q4,
    sum(salary)::DECIMAL(28, 2) AS total,
    arg_max(title, payroll_date) AS last_title
FROM fact_payroll_detail
GROUP BY name, pay_year
