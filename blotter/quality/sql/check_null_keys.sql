SELECT count(*) AS records, count(*) - count(uniqueid) AS null_keys FROM feed_records
