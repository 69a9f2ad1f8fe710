SELECT row_number() OVER (ORDER BY incident_date DESC NULLS LAST, uniqueid) AS position,
    incident_date, type_name, precinct_name, race_name, gender_name
FROM ({{star_join}})
QUALIFY position <= 100
