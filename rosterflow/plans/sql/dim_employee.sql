SELECT p.name, gender, estatus AS category, branch_id, division, department, title,
    fecha >= ALL (SELECT DISTINCT fecha FROM staging_lines) AS active, hire_date
FROM person_summaries p
JOIN located_lines ON recency = last_line
WHERE placed AND estatus IS NOT NULL
