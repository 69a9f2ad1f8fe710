WITH texts AS (SELECT file_id, file_name, file_text AS json_text FROM raw_files),
files AS (SELECT *, [o ->> 'uniqueid' FOR o IN objects] AS keys FROM ({{_json_objects}}))
SELECT file_id, file_name,
    CASE
        WHEN json_valid(json_text) IS NOT TRUE THEN 'malformed'
        WHEN objects IS NULL THEN 'not_a_record_list'
        WHEN list_count(keys) < len(keys) THEN 'null_keys'
        ELSE 'accepted'
    END AS verdict,
    len(keys) AS records, len(keys) - list_count(keys) AS null_keys,
    list_count(keys) - len(list_distinct(keys)) AS repeated_keys
FROM files
