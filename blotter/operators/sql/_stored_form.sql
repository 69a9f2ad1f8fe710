-- The rows of raw_rows, cleaned, under the star's column names and with its stand-ins.
SELECT * REPLACE (
        coalesce(incident_num, 'None') AS incident_num,
        coalesce(officer_id, 'None') AS officer_id,
        coalesce(subject_id, 'None') AS subject_id,
        coalesce(force_level, 0) AS force_level
    ),
    coalesce(incident_type_raw, 'None') AS type_name,
    precinct AS precinct_name, sector AS sector_name, subject_race AS race_name, subject_gender AS gender_name
FROM ({{_clean_values}})
