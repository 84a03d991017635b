SELECT name, hire_date, min(fecha) AS first_period, count(*) AS payments,
    sum(sueldo_nominal)::DECIMAL(28, 2) AS total_salary
FROM counted_lines
JOIN person_summaries USING (name)
WHERE fecha < hire_date
GROUP BY name, hire_date
