WITH months AS (
    SELECT name, fecha, sueldo_nominal AS salary,
        row_number() OVER (PARTITION BY name ORDER BY fecha)
            - row_number() OVER (PARTITION BY name, sueldo_nominal ORDER BY fecha) AS other_months
    FROM counted_lines
), runs AS (
    SELECT name, min(fecha) AS start_date, salary, count(*) AS payments
    FROM months
    GROUP BY name, salary, other_months
)
SELECT name, start_date, lead(start_date) OVER in_order - 1 AS end_date, salary, payments,
    salary::DECIMAL(27, 2) - lag(salary) OVER in_order AS salary_change
FROM runs
WINDOW in_order AS (PARTITION BY name ORDER BY start_date)
