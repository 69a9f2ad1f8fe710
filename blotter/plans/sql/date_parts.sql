SELECT feed_seq, incident_date, incident_time, incident_year, incident_month, day_of_week, hour_of_day
FROM ({{_cleaned_download}})
