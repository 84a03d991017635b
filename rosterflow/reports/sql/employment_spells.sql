WITH attendance AS (
    SELECT name, fecha, period_number,
        period_number - row_number() OVER (PARTITION BY name ORDER BY fecha) AS absences
    FROM counted_lines
), spells AS (
    SELECT name, min(fecha) AS first_period, max(fecha) AS last_period,
        min(period_number) AS opening, max(period_number) AS closing
    FROM attendance
    GROUP BY name, absences
)
SELECT name, row_number() OVER in_order::INTEGER AS spell_number, first_period, last_period,
    (closing - opening + 1)::INTEGER AS periods,
    (opening - lag(closing) OVER in_order - 1)::INTEGER AS periods_away,
    closing = max(closing) OVER () AS ongoing
FROM spells
WINDOW in_order AS (PARTITION BY name ORDER BY opening)
