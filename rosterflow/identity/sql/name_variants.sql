WITH spellings AS (
    SELECT name, count(*) AS line_count, trim(regexp_replace(
        translate(regexp_replace(upper(name), '[\x{300}-\x{36f}]', '', 'g'), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'),
        '[\pZ\t-\r\x85]+', ' ', 'g'
    ), ' ') AS folded
    FROM named_lines
    GROUP BY name
)
SELECT name, folded, line_count, count(*) OVER (PARTITION BY folded) AS variants,
    first(name) OVER (PARTITION BY folded ORDER BY line_count DESC, name) AS preferred
FROM spellings
QUALIFY variants > 1
