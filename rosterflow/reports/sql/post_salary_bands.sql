WITH posts AS (
    SELECT branch_id, division, department, title, min(sueldo_nominal) AS base_salary,
        count(*) FILTER (sueldo_nominal > 0) AS n,
        list(sueldo_nominal ORDER BY sueldo_nominal) FILTER (sueldo_nominal > 0) AS paid
    FROM located_lines
    WHERE placed
    GROUP BY ALL
)
SELECT branch_id, division, department, title, base_salary, n AS paid_lines, paid[1] AS lowest,
    paid[(n + 3) // 4] AS p25, paid[(n + 1) // 2] AS p50, paid[(3 * n + 3) // 4] AS p75,
    paid[n] AS highest
FROM posts
