SELECT p.name, fecha AS last_period,
    CASE
        WHEN branch_id IS NULL THEN 'branch'
        WHEN coalesce(division, '') = '' THEN 'division'
        WHEN coalesce(department, '') = '' THEN 'department'
        WHEN title IS NULL THEN 'title'
        ELSE 'category'
    END AS reason,
    known_category, reason = 'category' AND known_category IS NOT NULL AS recoverable,
    line_count, total_salary
FROM person_summaries p
ANTI JOIN dim_employee USING (name)
JOIN located_lines ON recency = last_line
