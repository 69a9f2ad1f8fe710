SELECT pull_id, source_id, record_pos, {{_feed_fields}}
FROM (
    SELECT pull_id, source_id, first_pos + unnest(range(len(objects))) AS record_pos, unnest(objects) AS object
    FROM ({{_pages_read}})
)
