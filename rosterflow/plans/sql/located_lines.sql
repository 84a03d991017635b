SELECT l.*, b.id AS branch_id, direccion AS division, departamento AS department, posicion AS title,
    coalesce(
        b.id IS NOT NULL AND direccion <> '' AND departamento <> '' AND posicion IS NOT NULL, false
    ) AS placed
FROM named_lines l
LEFT JOIN branches b
    ON b.id = try_cast(regexp_extract(sucursal, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS BIGINT)
