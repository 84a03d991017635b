WITH files AS (
    SELECT source_file,
        arg_max(cleaned, source_row) FILTER (upper(given_names) = 'TOTAL') AS printed,
        count(amount) AS kept_lines, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS kept_total
    FROM screened_rows
    GROUP BY source_file
)
SELECT source_file,
    CASE WHEN regexp_full_match(printed, '[0-9]+(\.[0-9]+)?')
        THEN coalesce(try_cast(printed AS DECIMAL(18, 2)), 0)
    END AS printed_total,
    kept_lines, kept_total, (kept_total - printed_total)::DECIMAL(28, 2) AS difference,
    CASE
        WHEN printed_total IS NULL THEN 'no_total'
        WHEN difference = 0 THEN 'balanced'
        ELSE 'differs'
    END AS status
FROM files
