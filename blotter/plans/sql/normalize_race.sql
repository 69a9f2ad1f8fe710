SELECT feed_seq, raw.subject_race AS raw_value, subject_race AS clean_value FROM ({{_cleaned_download}})
