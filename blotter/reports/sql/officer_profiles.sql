SELECT officer_id, count(*) AS records, count(*) FILTER (force_level >= 2) AS serious_records,
    count(DISTINCT nullif(incident_num, 'None')) AS incident_count,
    count(DISTINCT nullif(subject_id, 'None')) AS subject_count,
    min(incident_date) AS first_date, max(incident_date) AS last_date,
    first(precinct_name ORDER BY frequency DESC, precinct_name) AS main_precinct
FROM (SELECT *, count(precinct_name) OVER (PARTITION BY officer_id, precinct_name) AS frequency FROM ({{star_join}}))
WHERE officer_id <> 'None' GROUP BY officer_id
