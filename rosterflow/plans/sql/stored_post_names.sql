SELECT p.id AS post_id, d.branch_id, v.name AS division, d.name AS department, t.name AS title,
    base_salary
FROM stored_posts p
JOIN stored_departments d ON d.id = department_id
JOIN stored_divisions v ON v.id = division_id
JOIN stored_positions t ON t.id = position_id
