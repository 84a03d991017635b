WITH arrivals AS (
    SELECT fecha, make_timestamp(epoch_us(received_at))::DATE AS arrived,
        unnest(range(7))::INTEGER AS days_into_window
    FROM staging_lines
)
SELECT arrived - days_into_window AS window_start, count(*) AS row_count,
    count(*) FILTER (arrived - fecha > 10) AS late_rows,
    max(arrived - fecha)::INTEGER AS max_delay, min(fecha) AS oldest_period
FROM arrivals
GROUP BY window_start
