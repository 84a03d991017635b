WITH RECURSIVE moves AS (
    SELECT was.posicion AS a, now.posicion AS b FROM period_pairs WHERE period_number > 1
), titles AS (
    SELECT posicion AS title, count(*) FILTER (fecha = latest) AS people,
        coalesce(
            (SELECT count(*) FROM moves WHERE a IS NULL AND b = posicion) / nullif(steps, 0), 0
        ) AS intake
    FROM counted_lines,
        (SELECT max(fecha) AS latest, count(DISTINCT fecha) - 1 AS steps FROM staging_lines)
    WHERE posicion IS NOT NULL
    GROUP BY posicion, steps
), rates AS (
    SELECT a, b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS rate FROM moves GROUP BY a, b
    UNION ALL
    SELECT title, title, 1 FROM titles ANTI JOIN moves ON a = title
), projected (title, horizon, headcount) AS (
    SELECT title, 0, people::DOUBLE FROM titles
    UNION ALL
    SELECT t.title, horizon + 1, intake + sum(headcount * coalesce(rate, 0))
    FROM projected p
    JOIN titles t ON horizon < 12
    LEFT JOIN rates ON a = p.title AND b = t.title
    GROUP BY t.title, horizon, intake
)
SELECT * FROM projected WHERE horizon > 0
