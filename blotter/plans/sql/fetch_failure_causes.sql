WITH needed AS (
    SELECT pull_id, source_id, page_offset, attempt AS good_attempt FROM ({{_pages_read}})
    UNION ALL SELECT pull_id, source_id, failed_offset, 4 FROM ({{fetch_outcomes}}) WHERE status = 'failed'
),
tries AS (SELECT *, unnest(range(1, good_attempt)) AS attempt FROM needed),
answers AS (
    SELECT * FROM feed_pages
    QUALIFY row_number() OVER (PARTITION BY pull_id, source_id, page_offset, attempt ORDER BY response_id) = 1
)
SELECT pull_id, source_id, page_offset, attempt, http_status,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_valid(body) IS NOT TRUE THEN 'malformed'
        ELSE 'not_a_record_list'
    END AS cause,
    [2, 4, 0][attempt]::BIGINT AS wait_seconds, good_attempt < 4 AS recovered
FROM tries LEFT JOIN answers USING (pull_id, source_id, page_offset, attempt)
