WITH checks(table_name, column_name, rule, violations) AS (
    SELECT 'incidents', 'uniqueid', 'not_null', count(*) - count(uniqueid) FROM incidents
    UNION ALL SELECT 'incidents', 'incident_num', 'not_null', count(*) - count(incident_num) FROM incidents
    UNION ALL SELECT 'incidents', 'type_id', 'not_null', count(*) - count(type_id) FROM incidents
    UNION ALL SELECT 'incidents', 'officer_id', 'not_null', count(*) - count(officer_id) FROM incidents
    UNION ALL SELECT 'incidents', 'subject_id', 'not_null', count(*) - count(subject_id) FROM incidents
    UNION ALL SELECT 'incidents', 'uniqueid', 'unique', count(uniqueid) - count(DISTINCT uniqueid) FROM incidents
    UNION ALL SELECT 'incidents', 'type_id', 'foreign_key', count(type_id)
        FROM incidents ANTI JOIN incident_types USING (type_id)
    UNION ALL SELECT 'incidents', 'precinct_id', 'foreign_key', count(precinct_id)
        FROM incidents ANTI JOIN precincts USING (precinct_id)
    UNION ALL SELECT 'incidents', 'sector_id', 'foreign_key', count(sector_id)
        FROM incidents ANTI JOIN sectors USING (sector_id)
    UNION ALL SELECT 'incidents', 'race_id', 'foreign_key', count(race_id)
        FROM incidents ANTI JOIN races USING (race_id)
    UNION ALL SELECT 'incidents', 'gender_id', 'foreign_key', count(gender_id)
        FROM incidents ANTI JOIN genders USING (gender_id)
    UNION ALL SELECT 'incident_types', 'type_id', 'not_null', count(*) - count(type_id) FROM incident_types
    UNION ALL SELECT 'incident_types', 'type_name', 'not_null', count(*) - count(type_name) FROM incident_types
    UNION ALL SELECT 'incident_types', 'force_level', 'not_null', count(*) - count(force_level) FROM incident_types
    UNION ALL SELECT 'incident_types', 'type_id', 'unique', count(type_id) - count(DISTINCT type_id)
        FROM incident_types
    UNION ALL SELECT 'incident_types', 'type_name', 'unique', count(type_name) - count(DISTINCT type_name)
        FROM incident_types
    UNION ALL SELECT 'precincts', 'precinct_id', 'not_null', count(*) - count(precinct_id) FROM precincts
    UNION ALL SELECT 'precincts', 'precinct_name', 'not_null', count(*) - count(precinct_name) FROM precincts
    UNION ALL SELECT 'precincts', 'precinct_id', 'unique', count(precinct_id) - count(DISTINCT precinct_id)
        FROM precincts
    UNION ALL SELECT 'precincts', 'precinct_name', 'unique', count(precinct_name) - count(DISTINCT precinct_name)
        FROM precincts
    UNION ALL SELECT 'sectors', 'sector_id', 'not_null', count(*) - count(sector_id) FROM sectors
    UNION ALL SELECT 'sectors', 'sector_name', 'not_null', count(*) - count(sector_name) FROM sectors
    UNION ALL SELECT 'sectors', 'sector_id', 'unique', count(sector_id) - count(DISTINCT sector_id) FROM sectors
    UNION ALL SELECT 'sectors', 'sector_name', 'unique', count(sector_name) - count(DISTINCT sector_name) FROM sectors
    UNION ALL SELECT 'races', 'race_id', 'not_null', count(*) - count(race_id) FROM races
    UNION ALL SELECT 'races', 'race_name', 'not_null', count(*) - count(race_name) FROM races
    UNION ALL SELECT 'races', 'race_id', 'unique', count(race_id) - count(DISTINCT race_id) FROM races
    UNION ALL SELECT 'races', 'race_name', 'unique', count(race_name) - count(DISTINCT race_name) FROM races
    UNION ALL SELECT 'genders', 'gender_id', 'not_null', count(*) - count(gender_id) FROM genders
    UNION ALL SELECT 'genders', 'gender_name', 'not_null', count(*) - count(gender_name) FROM genders
    UNION ALL SELECT 'genders', 'gender_id', 'unique', count(gender_id) - count(DISTINCT gender_id) FROM genders
    UNION ALL SELECT 'genders', 'gender_name', 'unique', count(gender_name) - count(DISTINCT gender_name) FROM genders
)
SELECT *, violations = 0 AS passed FROM checks
