WITH staff AS (
    SELECT name, gender, status AS active, hire_date FROM stored_employees
    UNION ALL
    SELECT name, gender, active, hire_date FROM dim_employee ANTI JOIN stored_employees USING (name)
), paid AS (
    SELECT name, payroll_id::VARCHAR AS payroll, salary
    FROM stored_payments JOIN stored_employees e ON e.id = employee_id
    UNION ALL
    SELECT name, coalesce(p.id::VARCHAR, fecha::VARCHAR), salary
    FROM added_payments LEFT JOIN stored_payrolls p ON payroll_date = fecha
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY folded ORDER BY own_payments DESC, name) AS rank
    FROM (
        SELECT *, (SELECT count(*) FROM paid WHERE paid.name = staff.name) AS own_payments,
            trim(regexp_replace(translate(
                regexp_replace(upper(name), '[\x{300}-\x{36f}]', '', 'g'), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'
            ), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS folded
        FROM staff
    )
), merged AS (
    SELECT folded, arg_min(name, rank) AS name, count(*) AS members,
        first(gender ORDER BY gender NOT IN ('M', 'F'), rank) AS gender,
        min(hire_date) AS hire_date, bool_or(active) AS active
    FROM ranked GROUP BY folded
), contested AS (
    SELECT folded, salary, rank = min(rank) OVER (PARTITION BY folded, payroll) AS stays
    FROM paid JOIN ranked USING (name)
)
SELECT name, members, gender, hire_date, active,
    count(*) FILTER (stays) AS payments,
    coalesce(sum(salary) FILTER (stays), 0)::DECIMAL(28, 2) AS total_salary,
    coalesce(sum(salary) FILTER (NOT stays), 0)::DECIMAL(28, 2) AS set_aside_salary
FROM merged LEFT JOIN contested USING (folded)
GROUP BY ALL
