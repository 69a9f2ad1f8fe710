WITH good AS (SELECT * FROM update_log WHERE status = 'success')
SELECT min(bad.log_id) AS first_log_id, max(bad.log_id) AS last_log_id, count(*) AS failed_runs,
    first(bad.errors ORDER BY bad.log_id) AS first_error,
    earlier.run_timestamp AS last_good_at, later.run_timestamp AS recovered_at,
    epoch(date_trunc('second', later.run_timestamp) - date_trunc('second', earlier.run_timestamp))::BIGINT
        AS stale_seconds
FROM (SELECT * FROM update_log WHERE status IS DISTINCT FROM 'success') bad
ASOF LEFT JOIN good earlier ON bad.log_id > earlier.log_id
ASOF LEFT JOIN good later ON bad.log_id < later.log_id
GROUP BY earlier.log_id, earlier.run_timestamp, later.run_timestamp
