SELECT incident_num, count(*) AS records,
    count(DISTINCT nullif(officer_id, 'None')) AS officers, count(DISTINCT nullif(subject_id, 'None')) AS subjects,
    max(force_level) AS top_level, min(incident_date) AS first_date, max(incident_date) AS last_date,
    first(precinct_name ORDER BY frequency DESC, precinct_name) AS precinct_name
FROM (SELECT *, count(precinct_name) OVER (PARTITION BY incident_num, precinct_name) AS frequency FROM ({{star_join}}))
WHERE incident_num <> 'None' GROUP BY incident_num
