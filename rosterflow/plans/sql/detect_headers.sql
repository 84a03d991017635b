WITH texts AS (
    SELECT source_file, source_row,
        translate(lower(coalesce(array_to_string(list_transform(
            cells, lambda c: regexp_replace(c, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        ), ''), '')), 'áéíóú', 'aeiou') AS joined
    FROM sheet_rows
), scored AS (
    SELECT *, len(list_filter(
        -- The words by which a header row is recognised.
        ['cant', 'sucursal', 'cargo', 'ingreso bruto', 'sueldo nominal', 'nombre', 'apellido'],
        lambda keyword: contains(joined, keyword)
    )) AS found
    FROM texts
)
SELECT source_file,
    coalesce(min(source_row) FILTER (found > 0), 0) AS header_row,
    coalesce(arg_min(found, source_row) FILTER (found > 0), 0)::INTEGER AS keywords,
    min(source_row) FILTER (found >= 3) AS strict_row
FROM scored
GROUP BY source_file
