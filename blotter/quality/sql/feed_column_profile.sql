WITH fields AS (SELECT column_name AS field FROM (DESCRIBE feed_records) WHERE column_name <> 'feed_seq'),
cells AS (
    SELECT *, count(value) OVER (PARTITION BY field, value) AS frequency
    FROM feed_records UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (feed_seq))))
)
SELECT field, count(feed_seq) AS records, count(feed_seq) - count(value) AS nulls,
    count(*) FILTER (value IN ('', '-')) AS placeholders, count(DISTINCT value) AS distinct_values,
    max(length(value)) AS max_length, first(value ORDER BY frequency DESC, value) AS top_value,
    coalesce(max(frequency), 0) AS top_count
FROM fields LEFT JOIN cells USING (field) GROUP BY field
