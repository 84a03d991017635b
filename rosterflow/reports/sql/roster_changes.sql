SELECT name, fecha,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        CASE WHEN was.sucursal IS DISTINCT FROM now.sucursal THEN 'sucursal' END,
        CASE WHEN was.direccion IS DISTINCT FROM now.direccion THEN 'direccion' END,
        CASE WHEN was.departamento IS DISTINCT FROM now.departamento THEN 'departamento' END,
        CASE WHEN was.posicion IS DISTINCT FROM now.posicion THEN 'posicion' END,
        CASE WHEN was.sueldo_nominal IS DISTINCT FROM now.sueldo_nominal THEN 'sueldo_nominal' END,
        CASE WHEN was.estatus IS DISTINCT FROM now.estatus THEN 'estatus' END
    ) END AS changed_fields,
    was.sueldo_nominal AS old_salary, now.sueldo_nominal AS new_salary
FROM period_pairs
WHERE changed_fields IS DISTINCT FROM ''
