WITH texts AS (
    SELECT fecha_contratacion AS raw_text, count(*) AS row_count,
        regexp_replace(fecha_contratacion, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS t
    FROM roster_lines
    WHERE fecha_contratacion IS NOT NULL
    GROUP BY fecha_contratacion
), pieces AS (
    SELECT *,
        CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(t AS DOUBLE)
        END AS n,
        [nullif(try_cast(part AS INTEGER), 0) FOR part IN regexp_split_to_array(t, '[-/ ]')] AS p
    FROM texts
), readings AS (
    SELECT *,
        CASE WHEN n >= 0 AND n < 2958466
            THEN DATE '1900-01-01' + trunc(n - if(n > 59, 2, 1))::INTEGER
        END AS serial,
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?')
            THEN try(make_date(p[1], p[2], p[3]))
        END AS iso,
        CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}')
            THEN try(make_date(p[3], p[2], p[1]))
        END AS day_slash,
        CASE WHEN regexp_full_match(t, '\d\d?-\d\d?-\d{4}')
            THEN try(make_date(p[3], p[2], p[1]))
        END AS day_dash,
        CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}')
            THEN try(make_date(p[3], p[1], p[2]))
        END AS month_slash,
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN try(make_date(p[1], p[2], p[3]))
        END AS with_time
    FROM pieces
)
SELECT raw_text, row_count, coalesce(serial, iso, day_slash, day_dash, month_slash) AS hire_date,
    CASE hire_date
        WHEN serial THEN 'serial'
        WHEN iso THEN 'iso'
        WHEN day_slash THEN 'day_slash'
        WHEN day_dash THEN 'day_dash'
        WHEN month_slash THEN 'month_slash'
        ELSE 'invalid'
    END AS reading,
    coalesce(hire_date, with_time) AS lenient_date
FROM readings
