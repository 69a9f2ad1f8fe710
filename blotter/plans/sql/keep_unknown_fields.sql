WITH records AS (
    SELECT *, object ->> 'uniqueid' AS uniqueid
    FROM (
        SELECT pull_id, source_id, first_pos + unnest(range(len(objects))) AS record_pos, unnest(objects) AS object
        FROM ({{_pages_read}})
    )
    WHERE pull_id NOT IN (SELECT pull_id FROM ({{fetch_outcomes}}) WHERE status = 'failed')
),
survivors AS (
    SELECT * FROM records WHERE pull_id NOT IN (SELECT pull_id FROM records WHERE uniqueid IS NULL)
    QUALIFY row_number() OVER (PARTITION BY pull_id, uniqueid ORDER BY source_id, record_pos) = 1
),
known AS (SELECT column_name FROM (DESCRIBE ({{clean_records}})) UNION SELECT 'occured_date_time'),
extras AS (
    FROM (SELECT pull_id, uniqueid, unnest(json_keys(object)) AS field, unnest(object ->> '$.*') AS value FROM survivors)
    WHERE value <> '' AND field NOT IN (FROM known)
)
SELECT pull_id, uniqueid, field, value FROM survivors LEFT JOIN extras USING (pull_id, uniqueid)
