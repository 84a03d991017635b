WITH month_ends AS (
    SELECT DISTINCT last_day(unnest(days)) AS month_end
    FROM (
        SELECT generate_series(min(start_date), max(start_date), INTERVAL 1 DAY) AS days
        FROM stored_history
    )
), held AS (
    SELECT month_end, department_position_id, salary
    FROM month_ends
    JOIN stored_history ON month_end BETWEEN start_date AND coalesce(end_date, 'infinity')
    WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, month_end ORDER BY start_date DESC, id DESC
    ) = 1
)
SELECT month_end, branch_id, count(*) AS headcount, sum(salary)::DECIMAL(28, 2) AS total_salary
FROM held
LEFT JOIN stored_posts p ON p.id = department_position_id
LEFT JOIN stored_departments d ON d.id = department_id
GROUP BY month_end, branch_id
