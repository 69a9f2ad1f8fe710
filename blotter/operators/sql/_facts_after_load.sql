-- The fact table after raw_rows, each with its arrival and run_time, are upserted in order of arrival.
WITH loaded AS ({{_stored_form}}), old_lookups AS ({{_stored_lookups}}),
used_ids AS ({{_used_ids}})
SELECT * FROM incidents ANTI JOIN loaded USING (uniqueid)
UNION ALL
SELECT n.uniqueid, n.incident_num, n.type_id, n.incident_date, n.incident_time, n.incident_year, n.day_of_week,
    n.hour_of_day, n.precinct_id, n.sector_id, n.beat, n.officer_id, n.subject_id, n.race_id, n.gender_id,
    CASE WHEN o.uniqueid IS NULL THEN first(n.run_time) OVER loads ELSE o.created_at END, n.run_time
FROM ({{_with_grown_ids}}) n LEFT JOIN incidents o ON o.uniqueid = n.uniqueid
WINDOW loads AS (PARTITION BY n.uniqueid ORDER BY n.arrival)
QUALIFY lead(n.uniqueid) OVER loads IS NULL
