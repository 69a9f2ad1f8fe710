-- Each stored record with each of its five lookup ids that is not null.
UNPIVOT (
    SELECT uniqueid, type_id AS incident_types, precinct_id AS precincts, sector_id AS sectors,
        race_id AS races, gender_id AS genders
    FROM incidents
) ON COLUMNS(* EXCLUDE uniqueid) INTO NAME lookup VALUE id
