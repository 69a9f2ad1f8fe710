-- Every link in both directions, with the number of incidents shared.
SELECT x.officer_id AS a, y.officer_id AS b, count(*) AS weight
FROM ({{_attendance}}) x JOIN ({{_attendance}}) y USING (incident_num)
WHERE a <> b GROUP BY a, b
