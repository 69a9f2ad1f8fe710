WITH timed AS (
    SELECT *, incident_date + try_cast(incident_time || ':00' AS TIME) AS moment FROM incidents
    WHERE 'None' NOT IN (incident_num, officer_id, subject_id)
        AND regexp_full_match(incident_time, '([01]\d|2[0-3]):[0-5]\d')
)
SELECT a.uniqueid AS uniqueid_a, b.uniqueid AS uniqueid_b, a.incident_num AS incident_a, b.incident_num AS incident_b,
    officer_id, subject_id, abs(date_diff('minute', a.moment, b.moment)) AS minutes_apart
FROM timed a JOIN timed b USING (officer_id, subject_id)
WHERE a.uniqueid < b.uniqueid AND a.incident_num <> b.incident_num AND minutes_apart <= 30
