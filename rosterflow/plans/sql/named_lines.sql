-- Each staging line once, with its person, its period's number and how recent it is.
SELECT *, nombres || ' ' || apellidos AS name,
    dense_rank() OVER (ORDER BY fecha) AS period_number,
    row_number() OVER (ORDER BY fecha, source_file, source_row) AS recency
FROM (SELECT DISTINCT * FROM staging_lines)
