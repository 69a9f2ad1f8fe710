-- The first record of each key in each batch without null keys.
SELECT *, [batch_id, arrival_seq] AS arrival, max(fetched_at) OVER (PARTITION BY batch_id) AS run_time
FROM (SELECT DISTINCT * FROM feed_batches)
WHERE batch_id NOT IN (SELECT batch_id FROM feed_batches WHERE uniqueid IS NULL)
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY batch_id, uniqueid)
