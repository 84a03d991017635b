WITH measured (table_name, row_count, amount) AS (
    SELECT 'division', count(*), NULL FROM name_dimensions WHERE dimension = 'division'
    UNION ALL
    SELECT 'type_employee', count(*), NULL FROM name_dimensions WHERE dimension = 'type_employee'
    UNION ALL
    SELECT 'position', count(*), NULL FROM name_dimensions WHERE dimension = 'position'
    UNION ALL
    SELECT 'department', count(*), NULL FROM dim_department
    UNION ALL
    SELECT 'department_position', count(*), coalesce(sum(base_salary), 0)
    FROM bridge_department_position
    UNION ALL
    SELECT 'employee', count(*), NULL FROM dim_employee
    UNION ALL
    SELECT 'employee_position_history', count(*), coalesce(sum(salary), 0) FROM position_history
    UNION ALL
    SELECT 'payroll', count(*), NULL FROM dim_payroll
    UNION ALL
    SELECT 'payroll_detail', count(*), coalesce(sum(salary), 0) FROM fact_payroll_detail
)
SELECT table_name, row_count, amount::DECIMAL(28, 2) AS amount FROM measured
