WITH all_keys (kind, key_value) AS (
    SELECT 'name', nombres || ' ' || apellidos FROM staging_lines
    UNION ALL SELECT 'branch', sucursal FROM staging_lines
    UNION ALL SELECT 'title', posicion FROM staging_lines WHERE posicion IS NOT NULL
)
SELECT kind, key_value, count(*) AS estimated_rows
FROM all_keys
GROUP BY kind, key_value
HAVING count(*) * 100 >= (SELECT count(*) FROM staging_lines)
