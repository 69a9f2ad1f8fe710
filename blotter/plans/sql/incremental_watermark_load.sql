WITH RECURSIVE delivered AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_id) AS turn FROM (SELECT DISTINCT * FROM feed_batches)
),
runs AS (
    SELECT 0::BIGINT AS turn, false AS failed, NULL::TIMESTAMP AS watermark_before, NULL::TIMESTAMP AS watermark_after
    UNION ALL
    SELECT d.turn,
        bool_or(uniqueid IS NULL AND coalesce(modified_at > r.watermark_after, true)) AS rejected,
        r.watermark_after,
        if(rejected, r.watermark_after, greatest(r.watermark_after, max(modified_at)))
    FROM runs r JOIN delivered d ON d.turn = r.turn + 1
    GROUP BY d.turn, r.watermark_after
),
judged AS (
    SELECT *, coalesce(modified_at > watermark_before, true) AS is_due, is_due AND NOT failed AS is_loaded
    FROM delivered JOIN runs USING (turn)
),
marked AS (
    SELECT *, batch_id = min(batch_id) FILTER (is_loaded) OVER (PARTITION BY uniqueid)
        AND uniqueid NOT IN (SELECT uniqueid FROM incidents) AS is_new
    FROM judged
)
SELECT batch_id, if(failed, 'failed', 'success') AS status, watermark_before,
    count(*) FILTER (is_due) AS rows_selected,
    count(*) FILTER (NOT is_due) AS rows_skipped,
    count(DISTINCT uniqueid) FILTER (is_loaded AND is_new) AS records_new,
    count(DISTINCT uniqueid) FILTER (is_loaded AND NOT is_new) AS records_updated,
    watermark_after
FROM marked GROUP BY ALL
