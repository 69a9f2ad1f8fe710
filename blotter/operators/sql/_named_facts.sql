SELECT * FROM incidents
LEFT JOIN incident_types USING (type_id)
LEFT JOIN precincts USING (precinct_id)
LEFT JOIN sectors USING (sector_id)
LEFT JOIN races USING (race_id)
LEFT JOIN genders USING (gender_id)
