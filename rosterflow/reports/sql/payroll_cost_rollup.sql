SELECT fecha,
    (3 - grouping(sucursal) - grouping(direccion) - grouping(departamento))::INTEGER AS depth,
    sucursal, direccion, departamento, count(*) AS line_count, count(DISTINCT name) AS people,
    sum(sueldo_nominal)::DECIMAL(28, 2) AS total_salary
FROM named_lines
GROUP BY fecha, ROLLUP (sucursal, direccion, departamento)
