SELECT feed_seq, raw.sector AS raw_value, sector AS clean_value FROM ({{_cleaned_download}})
