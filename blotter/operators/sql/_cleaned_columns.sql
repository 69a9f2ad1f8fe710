uniqueid, incident_num, incident_type, precinct, sector, beat, officer_id, subject_id, subject_race,
subject_gender, incident_date, incident_time, incident_year, incident_month, day_of_week, hour_of_day,
incident_type_raw, force_level, force_level_label
