SELECT precinct, incident_date, count(DISTINCT uniqueid) AS reported_records,
    count(DISTINCT incident_num) AS reported_incidents, max(force_level) AS top_level
FROM ({{_cleaned_deliveries}})
WHERE uniqueid IS NOT NULL AND incident_date IS NOT NULL AND precinct IS NOT NULL GROUP BY ALL
