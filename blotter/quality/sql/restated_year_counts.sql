WITH fetched AS ({{fact_projection}}),
moved AS (
    SELECT o.incident_year AS old_year, n.incident_year AS new_year FROM fetched n JOIN incidents o USING (uniqueid)
    WHERE old_year IS DISTINCT FROM new_year
)
SELECT incident_year,
    count(*) FILTER (account = 'before') AS records_before, count(*) FILTER (account = 'added') AS added,
    count(*) FILTER (account = 'in') AS moved_in, count(*) FILTER (account = 'out') AS moved_out,
    count(*) FILTER (account = 'after') AS records_after
FROM (
    SELECT incident_year, 'before' AS account FROM incidents
    UNION ALL SELECT incident_year, 'added' FROM fetched ANTI JOIN incidents USING (uniqueid)
    UNION ALL SELECT new_year, 'in' FROM moved
    UNION ALL SELECT old_year, 'out' FROM moved
    UNION ALL SELECT incident_year, 'after' FROM fetched
    UNION ALL SELECT incident_year, 'after' FROM incidents ANTI JOIN fetched USING (uniqueid)
)
GROUP BY incident_year
