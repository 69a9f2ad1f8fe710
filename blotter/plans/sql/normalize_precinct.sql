SELECT feed_seq, raw.precinct AS raw_value, precinct AS clean_value FROM ({{_cleaned_download}})
