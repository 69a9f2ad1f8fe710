SELECT * FROM update_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) + 1 FROM update_log), TIMESTAMP '2025-01-13 06:00:00',
    count(*), count(*) - count(o.uniqueid), count(o.uniqueid),
    (SELECT format('Feed rejected: {} records have a null uniqueid', nullif(null_keys, 0)) FROM ({{check_null_keys}})),
    (SELECT if(null_keys = 0, 'success', 'failed') FROM ({{check_null_keys}}))
FROM ({{_gated_arrivals}}) n LEFT JOIN incidents o ON o.uniqueid = n.uniqueid
