SELECT incident_year, precinct_name, officer_id, count(DISTINCT incident_num) AS incident_count,
    rank() OVER (PARTITION BY incident_year, precinct_name ORDER BY incident_count DESC) AS place
FROM incidents JOIN precincts USING (precinct_id)
WHERE incident_year IS NOT NULL AND 'None' NOT IN (officer_id, incident_num)
GROUP BY incident_year, precinct_name, officer_id
QUALIFY place <= 10
