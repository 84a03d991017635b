WITH old AS (
    SELECT name, start_date, end_date, salary, false AS added
    FROM stored_history JOIN stored_employees e ON e.id = employee_id
)
FROM old
UNION ALL
SELECT name, start_date, end_date, salary, true
FROM post_intervals
SEMI JOIN (SELECT name FROM stored_employees UNION SELECT name FROM dim_employee) USING (name)
ANTI JOIN old USING (name, start_date)
