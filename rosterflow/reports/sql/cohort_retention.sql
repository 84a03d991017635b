WITH attendance AS (
    SELECT name, fecha, min(fecha) OVER so_far AS cohort,
        count(*) OVER so_far = period_number - min(period_number) OVER so_far + 1 AS never_away
    FROM counted_lines
    WINDOW so_far AS (PARTITION BY name ORDER BY fecha)
), cohorts AS (
    SELECT cohort, count(DISTINCT name) AS cohort_size FROM attendance GROUP BY cohort
)
SELECT c.cohort, p.fecha, cohort_size, count(name) AS present,
    count(*) FILTER (never_away) AS unbroken, present / cohort_size AS retention
FROM cohorts c
JOIN (SELECT DISTINCT fecha FROM staging_lines) p ON p.fecha >= c.cohort
LEFT JOIN attendance a ON a.cohort = c.cohort AND a.fecha = p.fecha
GROUP BY c.cohort, p.fecha, cohort_size
