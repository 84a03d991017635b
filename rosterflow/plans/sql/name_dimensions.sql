SELECT 'division' AS dimension, direccion AS name FROM staging_lines WHERE direccion <> ''
UNION
SELECT 'type_employee', estatus FROM staging_lines WHERE estatus IS NOT NULL
UNION
SELECT 'position', posicion FROM staging_lines WHERE posicion IS NOT NULL
