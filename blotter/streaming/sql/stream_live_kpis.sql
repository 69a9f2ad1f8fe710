SELECT incident_year, force_level, count(*) AS records, count(DISTINCT incident_num) AS distinct_incidents
FROM ({{_current_deliveries}}) WHERE incident_year IS NOT NULL GROUP BY ALL
