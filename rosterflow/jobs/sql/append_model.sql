WITH staff AS (
    SELECT name FROM stored_employees UNION SELECT name FROM dim_employee
), old_intervals AS (
    SELECT name, start_date, end_date
    FROM stored_history JOIN stored_employees e ON e.id = employee_id
), new_intervals AS (
    SELECT name, start_date, end_date
    FROM post_intervals
    SEMI JOIN staff USING (name)
    ANTI JOIN old_intervals USING (name, start_date)
), payments AS (
    SELECT DISTINCT l.name, fecha
    FROM counted_lines l
    JOIN (FROM old_intervals UNION ALL FROM new_intervals) h
        ON h.name = l.name AND fecha BETWEEN start_date AND coalesce(end_date, fecha)
), new_names AS (
    FROM name_dimensions
    EXCEPT SELECT 'division', name FROM stored_divisions
    EXCEPT SELECT 'type_employee', description FROM stored_employee_types
    EXCEPT SELECT 'position', name FROM stored_positions
), new_departments AS (
    FROM dim_department
    EXCEPT
    SELECT branch_id, v.name, d.name
    FROM stored_departments d JOIN stored_divisions v ON v.id = division_id
), added (table_name) AS (
    SELECT dimension FROM new_names
    UNION ALL SELECT 'department' FROM new_departments
    UNION ALL
    SELECT 'department_position'
    FROM bridge_department_position
    ANTI JOIN stored_post_names USING (branch_id, division, department, title)
    UNION ALL SELECT 'employee' FROM dim_employee ANTI JOIN stored_employees USING (name)
    UNION ALL SELECT 'employee_position_history' FROM new_intervals
    UNION ALL SELECT 'payroll' FROM dim_payroll
    UNION ALL SELECT 'payroll_detail' FROM payments
), existing (table_name, rows_before) AS (
    SELECT 'division', count(*) FROM stored_divisions
    UNION ALL SELECT 'type_employee', count(*) FROM stored_employee_types
    UNION ALL SELECT 'position', count(*) FROM stored_positions
    UNION ALL SELECT 'department', count(*) FROM stored_departments
    UNION ALL SELECT 'department_position', count(*) FROM stored_posts
    UNION ALL SELECT 'employee', count(*) FROM stored_employees
    UNION ALL SELECT 'employee_position_history', count(*) FROM stored_history
    UNION ALL VALUES ('payroll', 0), ('payroll_detail', 0)
)
SELECT e.table_name, rows_before, count(a.table_name) AS rows_added,
    rows_before + rows_added AS rows_after
FROM existing e
LEFT JOIN added a ON a.table_name = e.table_name
GROUP BY e.table_name, rows_before
