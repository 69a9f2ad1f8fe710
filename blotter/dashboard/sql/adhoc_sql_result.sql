SELECT incident_year, precinct_name, force_level, count(*) AS records, count(DISTINCT officer_id) AS officers
FROM ({{star_join}}) GROUP BY ALL
