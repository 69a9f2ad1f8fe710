-- The first record of each key in the newest download.
SELECT *, feed_seq AS arrival FROM feed_records WHERE uniqueid IS NOT NULL
QUALIFY feed_seq = min(feed_seq) OVER (PARTITION BY uniqueid)
