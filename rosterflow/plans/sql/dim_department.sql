SELECT DISTINCT branch_id, division, department
FROM located_lines
WHERE branch_id IS NOT NULL AND division <> '' AND department <> ''
