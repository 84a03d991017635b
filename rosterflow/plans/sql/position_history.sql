SELECT * FROM post_intervals SEMI JOIN dim_employee USING (name)
