WITH usual AS (
    SELECT name, list(sueldo_nominal ORDER BY sueldo_nominal)[(count(*) + 1) // 2] AS usual_salary
    FROM counted_lines
    WHERE sueldo_nominal > 0
    GROUP BY name
    HAVING count(*) >= 3
)
SELECT name, fecha, sueldo_nominal AS salary, usual_salary,
    CASE
        WHEN salary <= 0 THEN 'not_positive'
        WHEN salary > 3 * usual_salary::DECIMAL(28, 2) THEN 'high'
        WHEN 3 * salary::DECIMAL(28, 2) < usual_salary THEN 'low'
    END AS kind
FROM counted_lines
JOIN usual USING (name)
WHERE kind IS NOT NULL
