-- The first record of each key in the newest download, or nothing if any key is null.
SELECT * FROM ({{_first_arrivals}}) WHERE NOT EXISTS (SELECT 1 FROM feed_records WHERE uniqueid IS NULL)
