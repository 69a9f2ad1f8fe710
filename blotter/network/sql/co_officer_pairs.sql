WITH loads AS (SELECT officer_id, count(*) AS n FROM ({{_attendance}}) GROUP BY officer_id)
SELECT a AS officer_a, b AS officer_b, weight AS shared_incidents, weight / (x.n + y.n - weight) AS overlap
FROM ({{_officer_links}}) JOIN loads x ON x.officer_id = a JOIN loads y ON y.officer_id = b
WHERE a < b
