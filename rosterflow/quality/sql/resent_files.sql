WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY fecha, source_file) AS people
    FROM (SELECT DISTINCT fecha, source_file, name FROM named_lines)
)
SELECT fecha, a.source_file AS file_a, b.source_file AS file_b,
    count(*) / (a.people + b.people - count(*)) AS similarity
FROM members a
JOIN members b USING (fecha, name)
WHERE a.source_file < b.source_file
GROUP BY fecha, file_a, file_b, a.people, b.people
HAVING similarity >= 0.9
