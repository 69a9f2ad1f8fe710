SELECT row_number() OVER newest_first AS position, * EXCLUDE (log_id),
    first_value(run_timestamp) OVER newest_first AS last_refresh
FROM update_log WINDOW newest_first AS (ORDER BY log_id DESC)
