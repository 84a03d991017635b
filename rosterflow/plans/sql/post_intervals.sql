-- The runs of equal posts of everyone who has a placed line, employee or not.
WITH months AS (
    SELECT name, fecha,
        {branch_id: branch_id, division: division, department: department, title: title} AS post,
        max(sueldo_nominal) OVER (PARTITION BY name, fecha, post) AS salary
    FROM located_lines
    WHERE placed
    QUALIFY recency = max(recency) OVER (PARTITION BY name, fecha)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY fecha)
        - row_number() OVER (PARTITION BY name, post ORDER BY fecha) AS months_elsewhere,
        lead(fecha) OVER (PARTITION BY name ORDER BY fecha) AS following
    FROM months
), runs AS (
    SELECT name, post, min(fecha) AS start_date, arg_max_null(following, fecha) - 1 AS end_date,
        max(salary) AS salary
    FROM numbered
    GROUP BY name, post, months_elsewhere
)
SELECT name, start_date, post.*, end_date, salary FROM runs
