WITH stripped AS (
    SELECT *,
        regexp_replace(cantidad, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS count_text,
        regexp_replace(sucursal, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS branch_text
    FROM screened_rows
)
SELECT source_file, source_row,
    CASE
        WHEN count_text IS NULL THEN 1
        WHEN regexp_full_match(count_text, '[+-]?[0-9]+')
            THEN coalesce(try_cast(count_text AS BIGINT), 0)
        WHEN regexp_full_match(count_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN coalesce(try_cast(trunc(try_cast(count_text AS DOUBLE)) AS BIGINT), 0)
        ELSE 0
    END AS cantidad,
    -- The words that stand for a missing branch.
    if(branch_text NOT IN ('nan', 'NaN', 'None', ''), branch_text, '0') AS sucursal,
    direccion, departamento, nombres, apellidos, posicion, amount AS sueldo_nominal, estatus,
    g.genero, period AS fecha, hire_date AS fecha_contratacion
FROM stripped
JOIN backfill_gender g USING (source_file, source_row)
JOIN backfill_hire_date USING (source_file, source_row)
JOIN file_periods USING (source_file)
