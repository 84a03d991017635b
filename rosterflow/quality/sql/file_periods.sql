WITH files AS (
    SELECT source_file, count(*) AS row_count,
        [number FOR number IN range(1, 13) IF contains(upper(source_file), [
            -- The months in Spanish.
            'ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO',
            'JULIO', 'AGOSTO', 'SEPTIEMBRE', 'OCTUBRE', 'NOVIEMBRE', 'DICIEMBRE'
        ][number])] AS named_months,
        contains(source_file, '2026') AS in_2026
    FROM roster_lines
    GROUP BY source_file
)
SELECT source_file,
    last_day(make_date(if(in_2026, 2026, 2025), coalesce(named_months[1], 12), 1)) AS period,
    len(named_months) <> 1 OR in_2026 = contains(source_file, '2025') AS guessed,
    in_2026 AND list_has_any(named_months, [3, 4]) AS gender_source,
    list_has_any(named_months, [7, 8, 9]) AS hire_date_source,
    row_count
FROM files
