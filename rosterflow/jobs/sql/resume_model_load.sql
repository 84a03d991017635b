SELECT table_name, rows_before AS rows_after_stop, rows_after AS rows_after_restart,
    rows_after AS rows_after_rerun
FROM append_model
