WITH raw_rows AS (SELECT * FROM feed_batches)
SELECT * FROM ({{_clean_values}})
