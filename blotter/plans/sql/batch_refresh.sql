WITH fetched AS (SELECT DISTINCT pull_id, uniqueid FROM ({{fetch_raw_snapshot}})),
failures AS (
    SELECT *, (
        SELECT coalesce(
            first(
                concat_ws(', ', cause, 'status ' || c.http_status, if(c.http_status IS NULL, nullif(body, ''), NULL))
                ORDER BY attempt DESC, response_id
            ),
            'no_answer'
        )
        FROM ({{fetch_failure_causes}}) c JOIN feed_pages USING (pull_id, source_id, page_offset, attempt)
        WHERE c.pull_id = o.pull_id AND c.source_id = o.source_id AND NOT recovered
    ) AS cause
    FROM ({{fetch_outcomes}}) o WHERE status = 'failed'
),
pulls AS (
    SELECT pull_id, max(requested_at) AS run_timestamp, coalesce(
        (
            SELECT format(
                'No list of records at offset {} of source {} ({}); failed sources: {}',
                arg_min(failed_offset, source_id), min(source_id), arg_min(cause, source_id), count(*)
            )
            FROM failures WHERE failures.pull_id = p.pull_id
        ),
        (
            SELECT format('Feed rejected: {} records have a null uniqueid', nullif(count(*), 0))
            FROM ({{fetch_raw_snapshot}}) r WHERE r.pull_id = p.pull_id AND uniqueid IS NULL
        )
    ) AS errors
    FROM feed_pages p GROUP BY pull_id
),
loaded AS (
    SELECT pull_id, uniqueid,
        pull_id = min(pull_id) OVER (PARTITION BY uniqueid)
            AND uniqueid NOT IN (SELECT uniqueid FROM incidents) AS is_new
    FROM fetched JOIN pulls USING (pull_id) WHERE errors IS NULL
)
SELECT pull_id,
    (SELECT coalesce(max(log_id), 0) FROM update_log) + row_number() OVER (ORDER BY pull_id) AS log_id,
    run_timestamp,
    count(uniqueid) AS records_fetched,
    count(*) FILTER (is_new) AS records_new,
    count(*) FILTER (NOT is_new) AS records_updated,
    errors,
    if(errors IS NULL, 'success', 'failed') AS status
FROM pulls LEFT JOIN loaded USING (pull_id)
GROUP BY pull_id, run_timestamp, errors
