SELECT branch_id, division, department, title, min(sueldo_nominal) AS base_salary
FROM located_lines
WHERE placed
GROUP BY ALL
