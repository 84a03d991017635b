SELECT given_names AS nombres, surnames AS apellidos, genero, source_file, source_row
FROM screened_rows
JOIN file_periods USING (source_file)
WHERE verdict = 'kept' AND gender_source AND given_names <> '' AND surnames <> '' AND genero <> ''
QUALIFY row_number() OVER (
    PARTITION BY given_names, surnames ORDER BY period DESC, source_file DESC, source_row DESC
) = 1
