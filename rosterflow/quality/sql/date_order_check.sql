SELECT source_file,
    count(*) FILTER (reading = 'month_slash') AS month_first,
    count(*) FILTER (reading = 'day_slash' AND day(hire_date) > 12) AS day_first,
    count(*) FILTER (
        reading = 'day_slash' AND day(hire_date) <= 12 AND day(hire_date) <> month(hire_date)
    ) AS ambiguous,
    CASE
        WHEN month_first > day_first THEN 'month_first'
        WHEN month_first < day_first THEN 'day_first'
        ELSE 'unknown'
    END AS likely_order,
    if(likely_order = 'month_first', ambiguous, 0) AS suspect_rows
FROM roster_lines
JOIN parse_hire_dates ON raw_text = fecha_contratacion
WHERE reading IN ('day_slash', 'month_slash')
GROUP BY source_file
