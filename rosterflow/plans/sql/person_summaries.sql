WITH summaries AS (
    SELECT name, max(recency) AS last_line, min(fecha) AS first_period,
        min(fecha_contratacion) AS hire_date,
        arg_max(genero, recency) FILTER (genero <> '') AS stated,
        arg_max(estatus, recency) FILTER (estatus <> '') AS known_category,
        count(*) AS line_count, sum(sueldo_nominal)::DECIMAL(28, 2) AS total_salary
    FROM named_lines
    GROUP BY name
)
SELECT * EXCLUDE (stated),
    CASE
        WHEN regexp_matches(stated, '^(M$|(?i:masc))') THEN 'M'
        WHEN regexp_matches(stated, '^(F$|(?i:fem))') THEN 'F'
        ELSE 'N'
    END AS gender
FROM summaries
