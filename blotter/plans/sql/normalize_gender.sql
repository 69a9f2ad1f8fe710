SELECT feed_seq, raw.subject_gender AS raw_value, subject_gender AS clean_value FROM ({{_cleaned_download}})
