WITH files AS (
    SELECT source_file,
        [number FOR number IN range(1, 13) IF contains(upper(source_file), [
            -- The months in Spanish.
            'ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO',
            'JULIO', 'AGOSTO', 'SEPTIEMBRE', 'OCTUBRE', 'NOVIEMBRE', 'DICIEMBRE'
        ][number])] AS named_months
    FROM (SELECT DISTINCT source_file FROM sheet_rows)
), expected AS (
    SELECT source_file,
        last_day(make_date(
            if(contains(source_file, '2026'), 2026, 2025), coalesce(named_months[1], 12), 1
        )) AS period,
        unnest([
            -- The roster fields.
            'cantidad', 'sucursal', 'direccion', 'departamento', 'nombres', 'apellidos',
            'posicion', 'sueldo_nominal', 'estatus', 'genero', 'fecha_contratacion'
        ]) AS field
    FROM files
)
SELECT period, field, count(DISTINCT source_file) AS files,
    count(DISTINCT source_file) FILTER (header IS NOT NULL) AS files_with_field,
    count(DISTINCT source_file) FILTER (NOT used) AS files_doubled,
    count(DISTINCT header) AS spellings
FROM expected
LEFT JOIN map_header_columns USING (source_file, field)
GROUP BY period, field
