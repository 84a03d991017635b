-- Each person's counted line in a period (now) beside that of the period before (was).
WITH periods AS (SELECT DISTINCT period_number, fecha FROM named_lines)
SELECT coalesce(n.name, w.name) AS name, p.fecha, p.period_number,
    CASE WHEN w.name IS NOT NULL THEN w END AS was,
    CASE WHEN n.name IS NOT NULL THEN n END AS now
FROM counted_lines n
FULL JOIN counted_lines w ON w.name = n.name AND w.period_number + 1 = n.period_number
JOIN periods p ON p.period_number = coalesce(n.period_number, w.period_number + 1)
