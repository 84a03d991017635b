WITH stated AS (
    SELECT *,
        regexp_replace(genero, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
        -- The words that stand for a missing gender.
        CASE WHEN stripped NOT IN ('null', 'NULL', 'nan', 'NaN', 'None', '')
            THEN stripped
        END AS own
    FROM screened_rows
    WHERE verdict = 'kept'
)
SELECT s.source_file, s.source_row, coalesce(own, m.genero) AS genero,
    CASE
        WHEN own IS NOT NULL THEN 'own'
        WHEN m.genero IS NOT NULL THEN 'master'
        ELSE 'none'
    END AS origin
FROM stated s
LEFT JOIN gender_master m ON m.nombres = given_names AND m.apellidos = surnames
