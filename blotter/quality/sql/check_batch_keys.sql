SELECT batch_id, count(*) AS records, count(*) - count(uniqueid) AS null_keys,
    count(DISTINCT uniqueid) AS distinct_keys, records - null_keys - distinct_keys AS duplicate_rows,
    CASE WHEN null_keys > 0 THEN 'rejected' WHEN duplicate_rows > 0 THEN 'warning' ELSE 'clean' END AS verdict
FROM feed_batches GROUP BY batch_id
