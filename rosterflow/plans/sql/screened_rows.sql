WITH tidied AS (
    SELECT *, regexp_replace(
        translate(coalesce(sueldo_nominal, ''), '$,', ''),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    ) AS cleaned
    FROM roster_lines
)
SELECT *,
    CASE
        -- The headings of salary columns.
        WHEN lower(cleaned) IN ('sueldo nominal', 'ingreso bruto', 'ingreso neto')
            THEN 'repeated_header'
        WHEN cleaned <> '' AND NOT regexp_full_match(cleaned, '[0-9]+(\.[0-9]+)?') THEN 'bad_salary'
        WHEN coalesce(nombres, '') = '' OR coalesce(apellidos, '') = '' THEN 'no_name'
        ELSE 'kept'
    END AS verdict,
    CASE WHEN verdict = 'kept' THEN coalesce(try_cast(cleaned AS DECIMAL(18, 2)), 0) END AS amount,
    regexp_replace(nombres, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS given_names,
    regexp_replace(apellidos, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS surnames
FROM tidied
