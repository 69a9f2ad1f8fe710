SELECT feed_seq, raw.beat AS raw_value, beat AS clean_value FROM ({{_cleaned_download}})
