WITH met AS (
    SELECT officer_id, subject_id, min(incident_date) AS day, max(force_level) AS level,
        row_number() OVER timeline AS turn, level > lag(level) OVER timeline AS escalated
    FROM ({{star_join}}) WHERE incident_date IS NOT NULL AND 'None' NOT IN (officer_id, subject_id, incident_num)
    GROUP BY officer_id, subject_id, incident_num
    WINDOW timeline AS (PARTITION BY officer_id, subject_id ORDER BY min(incident_date), incident_num)
)
SELECT officer_id, subject_id, count(*) AS encounters,
    arg_min(day, turn) AS first_date, arg_min(level, turn) AS first_level,
    arg_max(day, turn) AS last_date, arg_max(level, turn) AS last_level, count(*) FILTER (escalated) AS escalations
FROM met GROUP BY ALL HAVING count(*) > 1
