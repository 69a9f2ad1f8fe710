WITH raw_rows AS (SELECT *, f AS raw FROM feed_records f)
SELECT * FROM ({{_clean_values}})
