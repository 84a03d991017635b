SELECT source_file, source_row, l.branch_id, v.id AS division_id, d.id AS department_id,
    t.id AS position_id, p.id AS post_id, c.id AS type_employee_id, e.id AS employee_id,
    CASE
        WHEN l.branch_id IS NULL THEN 'branch'
        WHEN v.id IS NULL THEN 'division'
        WHEN d.id IS NULL THEN 'department'
        WHEN t.id IS NULL THEN 'position'
        WHEN p.id IS NULL THEN 'post'
        WHEN c.id IS NULL THEN 'category'
    END AS failed_at
FROM located_lines l
LEFT JOIN stored_divisions v ON v.name = division
LEFT JOIN stored_departments d
    ON d.branch_id = l.branch_id AND d.division_id = v.id AND d.name = department
LEFT JOIN stored_positions t ON t.name = title
LEFT JOIN stored_posts p ON p.department_id = d.id AND p.position_id = t.id
LEFT JOIN stored_employee_types c ON c.description = estatus
LEFT JOIN stored_employees e ON e.name = l.name
