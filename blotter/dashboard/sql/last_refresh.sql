SELECT run_timestamp AS last_refresh FROM update_log WHERE log_id = (SELECT max(log_id) FROM update_log)
