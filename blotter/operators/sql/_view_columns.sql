uniqueid, incident_num, type_name, force_level, incident_date, incident_time, incident_year, day_of_week,
hour_of_day, precinct_name, sector_name, beat, officer_id, subject_id, race_name, gender_name
