WITH stages(stage, run_time) AS (
    VALUES ('stopped', TIMESTAMP '2025-01-13 06:00:00'), ('restarted', TIMESTAMP '2025-01-13 07:00:00'),
        ('repeated', TIMESTAMP '2025-01-13 08:00:00')
),
keys AS (
    SELECT o.uniqueid IS NOT NULL AS was_stored, n.uniqueid IS NOT NULL AS is_loaded, created_at, updated_at
    FROM incidents o FULL JOIN ({{_gated_arrivals}}) n ON o.uniqueid = n.uniqueid
),
seen AS (
    SELECT 'stopped' AS stage, created_at, updated_at, false AS is_loaded, was_stored FROM keys WHERE was_stored
    UNION ALL
    SELECT unnest(['restarted', 'repeated']), if(was_stored, created_at, TIMESTAMP '2025-01-13 07:00:00'),
        updated_at, is_loaded, unnest([was_stored, true])
    FROM keys
)
SELECT stage,
    count(was_stored) AS fact_rows,
    if(stage = 'stopped', (SELECT count(*) FROM ({{_stored_lookups}})), (SELECT count(*) FROM ({{dimension_upsert}})))
        AS lookup_rows,
    count(*) FILTER (created_at = run_time) AS created_now,
    count(*) FILTER (is_loaded OR updated_at = run_time) AS updated_now,
    count(*) FILTER (is_loaded AND NOT was_stored) AS records_new,
    count(*) FILTER (is_loaded AND was_stored) AS records_updated
FROM stages LEFT JOIN seen USING (stage)
GROUP BY stage
