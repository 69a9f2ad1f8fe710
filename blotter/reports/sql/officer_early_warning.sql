WITH involvements AS (
    SELECT officer_id, min(incident_date) AS alert_date, max(force_level) >= 2 AS serious FROM ({{star_join}})
    WHERE incident_date IS NOT NULL AND 'None' NOT IN (officer_id, incident_num) GROUP BY officer_id, incident_num
)
SELECT DISTINCT officer_id, alert_date,
    count(*) OVER half_year AS incidents_180d, count(*) FILTER (serious) OVER half_year AS serious_180d
FROM involvements
WINDOW half_year AS (PARTITION BY officer_id ORDER BY alert_date RANGE INTERVAL 179 DAYS PRECEDING)
QUALIFY incidents_180d >= 5
