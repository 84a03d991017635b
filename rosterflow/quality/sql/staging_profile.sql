SELECT fecha, column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(*) FILTER (regexp_matches(cell, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]$')) AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length
FROM staging_lines
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    sucursal, direccion, departamento, nombres, apellidos, posicion, estatus, genero
))
GROUP BY fecha, column_name
