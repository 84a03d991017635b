SELECT p.name, first_period, fecha AS last_period, sucursal, posicion, sueldo_nominal AS salary,
    known_category AS category, gender, hire_date
FROM person_summaries p
JOIN named_lines ON recency = last_line
