SELECT name,
    count(*) FILTER (regexp_matches(genero, '^(M$|(?i:masc))')) > 0
        AND count(*) FILTER (regexp_matches(genero, '^(F$|(?i:fem))')) > 0 AS gender_conflict,
    count(DISTINCT fecha_contratacion) AS hire_dates,
    min(fecha_contratacion) AS earliest_hire, max(fecha_contratacion) AS latest_hire,
    count(DISTINCT (nombres, apellidos)) AS name_splits
FROM named_lines
GROUP BY name
HAVING gender_conflict OR hire_dates > 1 OR name_splits > 1
