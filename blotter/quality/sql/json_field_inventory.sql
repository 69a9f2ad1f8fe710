WITH texts AS (SELECT file_id, file_text AS json_text FROM raw_files),
members AS (
    SELECT file_id, unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS kind
    FROM (SELECT file_id, unnest(objects) AS object FROM ({{_json_objects}}))
)
SELECT field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS records, count(DISTINCT file_id) AS files,
    field IN (SELECT column_name FROM (DESCRIBE feed_records) WHERE column_name <> 'feed_seq') AS expected
FROM members GROUP BY field, json_type
