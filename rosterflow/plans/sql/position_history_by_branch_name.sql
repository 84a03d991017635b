WITH placed_by_name AS (
    SELECT l.name, fecha, recency, sueldo_nominal,
        {branch_id: min(b.id), division: direccion, department: departamento, title: posicion}
            AS post
    FROM named_lines l
    JOIN branches b ON b.name = sucursal
    JOIN bridge_department_position ON branch_id = b.id AND division = direccion
        AND department = departamento AND title = posicion
    WHERE l.name IN (SELECT name FROM dim_employee)
    GROUP BY l.name, fecha, recency, sueldo_nominal, direccion, departamento, posicion
), months AS (
    SELECT name, fecha, post, max(sueldo_nominal) OVER (PARTITION BY name, fecha, post) AS salary
    FROM placed_by_name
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
