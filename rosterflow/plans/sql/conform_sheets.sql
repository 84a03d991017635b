SELECT s.source_file, source_row,
    max(cells[column_index + 1]) FILTER (field = 'cantidad') AS cantidad,
    max(cells[column_index + 1]) FILTER (field = 'sucursal') AS sucursal,
    max(cells[column_index + 1]) FILTER (field = 'direccion') AS direccion,
    max(cells[column_index + 1]) FILTER (field = 'departamento') AS departamento,
    max(cells[column_index + 1]) FILTER (field = 'nombres') AS nombres,
    max(cells[column_index + 1]) FILTER (field = 'apellidos') AS apellidos,
    max(cells[column_index + 1]) FILTER (field = 'posicion') AS posicion,
    max(cells[column_index + 1]) FILTER (field = 'sueldo_nominal') AS sueldo_nominal,
    max(cells[column_index + 1]) FILTER (field = 'estatus') AS estatus,
    max(cells[column_index + 1]) FILTER (field = 'genero') AS genero,
    max(cells[column_index + 1]) FILTER (field = 'fecha_contratacion') AS fecha_contratacion
FROM sheet_rows s
JOIN detect_headers h ON h.source_file = s.source_file AND s.source_row > h.header_row
LEFT JOIN map_header_columns m ON m.source_file = s.source_file AND m.used
GROUP BY s.source_file, source_row
