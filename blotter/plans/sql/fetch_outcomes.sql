SELECT pull_id, source_id,
    CASE WHEN bool_or(len(objects) < page_limit) THEN 'complete' ELSE 'failed' END AS status,
    count(objects) AS pages_read,
    coalesce(sum(len(objects)), 0)::BIGINT AS records_read,
    (coalesce(sum(attempt - 1), 0) + if(status = 'failed', 2, 0))::BIGINT AS retries,
    (coalesce(sum([0, 2, 6][attempt]), 0) + if(status = 'failed', 6, 0))::BIGINT AS wait_seconds,
    CASE WHEN status = 'failed' THEN coalesce(max(page_offset + page_limit), 0) END AS failed_offset
FROM (SELECT DISTINCT pull_id, source_id FROM feed_pages) LEFT JOIN ({{_pages_read}}) USING (pull_id, source_id)
GROUP BY pull_id, source_id
