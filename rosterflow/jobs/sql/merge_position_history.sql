WITH first_new AS (
    SELECT * FROM position_history QUALIFY start_date = min(start_date) OVER (PARTITION BY name)
), earlier AS (
    SELECT e.name, h.id, h.start_date, h.salary, f.start_date AS new_start, f.salary AS new_salary,
        p.post_id IS NOT NULL
            AND h.start_date = max(h.start_date) OVER (PARTITION BY e.name) AS fuses
    FROM stored_history h
    JOIN stored_employees e ON e.id = h.employee_id
    JOIN first_new f ON f.name = e.name AND h.start_date < f.start_date
    LEFT JOIN stored_post_names p ON p.post_id = h.department_position_id
        AND p.branch_id = f.branch_id AND p.division = f.division
        AND p.department = f.department AND p.title = f.title
    QUALIFY h.id = max(h.id) OVER (PARTITION BY e.name, h.start_date)
), merged AS (
    SELECT name, start_date, if(fuses, greatest(salary, new_salary), salary) AS salary,
        id AS stored_id, if(fuses, 'fused', 'stored') AS origin
    FROM earlier
    UNION ALL
    SELECT name, start_date, salary, NULL, 'new'
    FROM position_history n
    ANTI JOIN earlier o ON o.name = n.name AND o.new_start = n.start_date AND o.fuses
)
SELECT name, start_date,
    lead(start_date) OVER (PARTITION BY name ORDER BY start_date) - 1 AS end_date,
    salary, stored_id, origin
FROM merged
