WITH contacts AS (
    SELECT subject_id, incident_num, min(incident_date) AS contact_date,
        row_number() OVER timeline AS contact_number, lag(incident_num) OVER timeline AS previous_incident,
        contact_date - lag(contact_date) OVER timeline AS gap_days
    FROM incidents WHERE incident_date IS NOT NULL AND 'None' NOT IN (subject_id, incident_num)
    GROUP BY subject_id, incident_num
    WINDOW timeline AS (PARTITION BY subject_id ORDER BY min(incident_date), incident_num)
)
SELECT *, 1 + count(*) FILTER (gap_days > 30) OVER (PARTITION BY subject_id ORDER BY contact_number) AS episode
FROM contacts
