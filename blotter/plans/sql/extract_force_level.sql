SELECT feed_seq, incident_type_raw, force_level, force_level_label FROM ({{_cleaned_download}})
