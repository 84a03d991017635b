SELECT fecha, sucursal, count(*) AS line_count, sum(sueldo_nominal)::DECIMAL(28, 2) AS total_salary,
    count(*) FILTER (sueldo_nominal = 0) AS zero_salaries, max(received_at) AS last_received
FROM named_lines
GROUP BY fecha, sucursal
