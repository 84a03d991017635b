WITH flows AS (
    SELECT fecha, now.sucursal AS sucursal, true AS present,
        CASE
            WHEN fecha = first_period THEN 'joiner'
            WHEN was IS NULL THEN 'returner'
            WHEN was.sucursal <> now.sucursal THEN 'in'
        END AS flow
    FROM period_pairs JOIN person_summaries USING (name)
    WHERE now IS NOT NULL
    UNION ALL
    SELECT fecha, was.sucursal, false,
        CASE WHEN now IS NULL THEN 'leaver' WHEN was.sucursal <> now.sucursal THEN 'out' END
    FROM period_pairs
    WHERE was IS NOT NULL
)
SELECT fecha, sucursal, count(*) FILTER (present) AS headcount,
    count(*) FILTER (flow = 'joiner') AS joiners,
    count(*) FILTER (flow = 'returner') AS returners,
    count(*) FILTER (flow = 'in') AS transfers_in,
    count(*) FILTER (flow = 'out') AS transfers_out,
    count(*) FILTER (flow = 'leaver') AS leavers
FROM flows
GROUP BY fecha, sucursal
