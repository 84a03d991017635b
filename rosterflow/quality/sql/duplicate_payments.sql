SELECT name, fecha, count(*) AS line_count, count(DISTINCT source_file) AS file_count,
    count(DISTINCT (sucursal, direccion, departamento, posicion)) AS post_count,
    sum(sueldo_nominal)::DECIMAL(28, 2) AS total_salary,
    (total_salary - arg_max(sueldo_nominal, recency))::DECIMAL(28, 2) AS excess,
    CASE
        WHEN post_count > 1 THEN 'several_posts'
        WHEN count(DISTINCT sueldo_nominal) = 1 THEN 'same_amount'
        ELSE 'different_amounts'
    END AS kind
FROM named_lines
GROUP BY name, fecha
HAVING count(*) > 1
