WITH merged AS (
    SELECT name, s.id AS stored_id, (s.gender, s.status, s.hire_date) AS before,
        coalesce(nullif(d.gender, 'N'), s.gender, 'N') AS gender,
        name IN (SELECT name FROM named_lines QUALIFY fecha = max(fecha) OVER ()) AS status,
        least(s.hire_date, d.hire_date) AS hire_date
    FROM stored_employees s
    FULL JOIN dim_employee d USING (name)
)
SELECT name, stored_id, gender, status, hire_date,
    CASE
        WHEN stored_id IS NULL THEN 'inserted'
        WHEN before IS DISTINCT FROM (gender, status, hire_date) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM merged
