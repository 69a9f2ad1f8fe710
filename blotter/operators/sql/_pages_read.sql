-- The pages that a downloader reaches by starting at offset 0 and going on while pages are full.
WITH RECURSIVE texts AS (SELECT *, body AS json_text FROM feed_pages WHERE attempt <= 3 AND http_status < 400),
good AS (
    SELECT pull_id, source_id, page_offset, page_limit, attempt, objects FROM ({{_json_objects}})
    WHERE objects IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pull_id, source_id, page_offset ORDER BY attempt, response_id) = 1
),
reached AS (
    SELECT *, 0::BIGINT AS first_pos FROM good WHERE page_offset = 0
    UNION ALL
    SELECT g.*, r.first_pos + len(r.objects)
    FROM reached r JOIN good g
        ON (g.pull_id, g.source_id, g.page_offset) = (r.pull_id, r.source_id, r.page_offset + r.page_limit)
    WHERE len(r.objects) >= r.page_limit
)
SELECT * FROM reached
