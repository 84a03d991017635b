WITH steps AS (
    SELECT fecha, coalesce(was.sueldo_nominal, 0)::DECIMAL(28, 2) AS old_pay,
        coalesce(now.sueldo_nominal, 0)::DECIMAL(28, 2) AS new_pay,
        CASE
            WHEN was IS NULL THEN 'arrival'
            WHEN now IS NULL THEN 'departure'
            WHEN (was.sucursal, was.direccion, was.departamento, was.posicion)
                IS DISTINCT FROM (now.sucursal, now.direccion, now.departamento, now.posicion)
                THEN 'post'
            ELSE 'pay'
        END AS cause
    FROM period_pairs
    WHERE period_number > 1
)
SELECT fecha, sum(old_pay)::DECIMAL(28, 2) AS previous_total,
    sum(if(cause = 'arrival', new_pay - old_pay, 0))::DECIMAL(28, 2) AS arrivals,
    sum(if(cause = 'departure', new_pay - old_pay, 0))::DECIMAL(28, 2) AS departures,
    sum(if(cause = 'post', new_pay - old_pay, 0))::DECIMAL(28, 2) AS post_changes,
    sum(if(cause = 'pay', new_pay - old_pay, 0))::DECIMAL(28, 2) AS pay_changes,
    sum(new_pay)::DECIMAL(28, 2) AS total
FROM steps
GROUP BY fecha
