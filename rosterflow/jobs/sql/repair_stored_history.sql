WITH usable AS (
    SELECT * FROM stored_history
    WHERE employee_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY employee_id, start_date)
), closed AS (
    SELECT id, employee_id, start_date, end_date AS old_end_date, coalesce(
        (
            SELECT min(later.start_date) - 1 FROM usable later
            WHERE later.employee_id = h.employee_id AND later.start_date > h.start_date
        ),
        CASE WHEN h.end_date >= start_date THEN h.end_date END
    ) AS end_date
    FROM usable h
)
SELECT *,
    CASE
        WHEN end_date IS NOT DISTINCT FROM old_end_date THEN 'none'
        WHEN old_end_date IS NULL THEN 'left_open'
        WHEN old_end_date < start_date THEN 'inverted'
        WHEN old_end_date < end_date THEN 'gap'
        ELSE 'overlap'
    END AS fault
FROM closed
