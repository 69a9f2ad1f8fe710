WITH raw_rows AS ({{_first_arrivals}}), old_lookups AS ({{_stored_lookups}}),
dangling AS (FROM ({{_fact_ids}}) ANTI JOIN old_lookups USING (lookup, id)),
names AS (
    UNPIVOT (
        SELECT uniqueid, force_level, type_name AS incident_types, precinct_name AS precincts,
            sector_name AS sectors, race_name AS races, gender_name AS genders
        FROM ({{_stored_form}})
    ) ON COLUMNS(* EXCLUDE (uniqueid, force_level)) INTO NAME lookup VALUE name
),
votes AS (
    SELECT lookup, id, name, count(*) AS witnesses, min(force_level) FILTER (lookup = 'incident_types') AS force_level
    FROM dangling JOIN names USING (uniqueid, lookup) ANTI JOIN old_lookups USING (lookup, name) GROUP BY ALL
),
proposals AS (FROM votes QUALIFY row_number() OVER (PARTITION BY lookup, id ORDER BY witnesses DESC, name) = 1),
restored AS (FROM proposals QUALIFY row_number() OVER (PARTITION BY lookup, name ORDER BY witnesses DESC, id) = 1)
FROM (SELECT lookup, id, count(*) AS records FROM dangling GROUP BY ALL) LEFT JOIN restored USING (lookup, id)
