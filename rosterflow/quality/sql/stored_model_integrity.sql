WITH of_history (row_id, rule) AS (
    SELECT id, 'no_employee' FROM stored_history ANTI JOIN stored_employees e ON e.id = employee_id
    UNION
    SELECT id, 'inverted' FROM stored_history WHERE end_date < start_date
    UNION
    SELECT a.id, 'overlap'
    FROM stored_history a JOIN stored_history b USING (employee_id)
    WHERE a.id <> b.id
        AND greatest(a.start_date, b.start_date) <= least(a.end_date, b.end_date, DATE 'infinity')
    UNION
    SELECT id, 'unknown_post' FROM stored_history
    WHERE department_position_id NOT IN (SELECT id FROM stored_posts)
), careers AS (
    SELECT employee_id AS id, last(department_position_id ORDER BY start_date, h.id) AS last_post,
        count(*) - count(end_date) AS still_open
    FROM stored_history h
    GROUP BY employee_id
), of_employees (row_id, rule) AS (
    SELECT id, 'no_history' FROM stored_employees ANTI JOIN careers USING (id)
    UNION
    SELECT id, 'stale_post' FROM stored_employees JOIN careers USING (id)
    WHERE department_position_id <> last_post
    UNION
    SELECT id, 'several_open' FROM stored_employees JOIN careers USING (id) WHERE still_open > 1
    UNION
    SELECT id, 'bad_gender' FROM stored_employees WHERE gender NOT IN ('M', 'F', 'N')
    UNION
    SELECT id, 'unknown_post' FROM stored_employees
    WHERE department_position_id NOT IN (SELECT id FROM stored_posts)
)
SELECT 'stored_history' AS table_name, * FROM of_history
UNION ALL
SELECT 'stored_employees', * FROM of_employees
