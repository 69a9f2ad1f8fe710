SELECT concat(
        1 - grouping(incident_year), 1 - grouping(force_level), 1 - grouping(precinct_name),
        1 - grouping(race_name), 1 - grouping(gender_name)
    ) AS grouped_by,
    incident_year, force_level, precinct_name, race_name, gender_name,
    count(*) AS records, count(DISTINCT incident_num) AS distinct_incidents
FROM ({{star_join}})
GROUP BY CUBE (incident_year, force_level, precinct_name, race_name, gender_name)
HAVING count(*) > 0
