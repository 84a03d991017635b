SELECT s.source_file, s.source_row, coalesce(own.hire_date, trusted.hire_date) AS hire_date,
    CASE
        WHEN own.hire_date IS NOT NULL THEN 'own'
        WHEN trusted.hire_date IS NOT NULL THEN 'master'
        ELSE 'none'
    END AS origin
FROM screened_rows s
LEFT JOIN parse_hire_dates own ON own.raw_text = s.fecha_contratacion
LEFT JOIN hire_date_master m ON m.nombres = given_names AND m.apellidos = surnames
LEFT JOIN parse_hire_dates trusted ON trusted.raw_text = m.raw_text
WHERE verdict = 'kept'
