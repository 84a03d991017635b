SELECT source_file, source_row, nombres, apellidos, hire_date AS read_as,
    make_date(year(hire_date), day(hire_date), month(hire_date)) AS meant
FROM roster_lines
JOIN parse_hire_dates ON raw_text = fecha_contratacion
JOIN date_order_check USING (source_file)
WHERE likely_order = 'month_first' AND reading = 'day_slash'
    AND day(hire_date) <= 12 AND day(hire_date) <> month(hire_date)
