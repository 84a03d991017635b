WITH costs AS (
    SELECT branch_id, 12 * year(payroll_date) + month(payroll_date) AS x, sum(salary)::DOUBLE AS y
    FROM fact_payroll_detail
    GROUP BY branch_id, payroll_date
), ahead AS (
    SELECT unnest([last_day(latest + to_months(n)) FOR n IN [1, 2, 3]]) AS forecast_date
    FROM (SELECT max(fecha) AS latest FROM staging_lines)
)
SELECT branch_id, forecast_date, count(*)::INTEGER AS observations,
    regr_intercept(y, x - 12 * year(forecast_date) - month(forecast_date)) AS forecast
FROM costs, ahead
GROUP BY branch_id, forecast_date
HAVING count(DISTINCT x) >= 3
