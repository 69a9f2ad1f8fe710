SELECT count(DISTINCT uniqueid) AS distinct_keys, count(uniqueid) - distinct_keys AS duplicate_rows FROM feed_records
