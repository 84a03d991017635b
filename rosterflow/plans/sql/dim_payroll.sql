SELECT DISTINCT fecha AS payroll_date,
    format('Pago nomina {} {:04d}', [
        -- The months in Spanish.
        'Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio',
        'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'
    ][month(fecha)], year(fecha)) AS description
FROM staging_lines
