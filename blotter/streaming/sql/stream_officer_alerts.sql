WITH sightings AS (
    SELECT officer_id, incident_date, incident_num,
        count(*) OVER (
            PARTITION BY officer_id ORDER BY incident_date
            RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) = 0 AS opens_burst
    FROM ({{_cleaned_deliveries}})
    WHERE uniqueid IS NOT NULL AND officer_id IS NOT NULL AND incident_num IS NOT NULL AND incident_date IS NOT NULL
)
SELECT officer_id, first_date, max(incident_date) AS last_date, count(DISTINCT incident_num) AS incident_count
FROM (
    SELECT *,
        max(incident_date) FILTER (opens_burst) OVER (PARTITION BY officer_id ORDER BY incident_date) AS first_date
    FROM sightings
)
GROUP BY officer_id, first_date HAVING incident_count >= 3
