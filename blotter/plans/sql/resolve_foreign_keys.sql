SELECT uniqueid, type_name, type_id, precinct_name, precinct_id, sector_name, sector_id,
    race_name, race_id, gender_name, gender_id
FROM ({{fact_projection}})
LEFT JOIN incident_types USING (type_name)
LEFT JOIN precincts USING (precinct_name)
LEFT JOIN sectors USING (sector_name)
LEFT JOIN races USING (race_name)
LEFT JOIN genders USING (gender_name)
