WITH places AS (
    SELECT 3 - grouping(precinct_name) - grouping(sector_name) - grouping(beat) AS depth,
        precinct_name, sector_name, beat, count(*) AS records,
        count(*) FILTER (force_level >= 2) AS serious_records, count(DISTINCT incident_num) AS distinct_incidents
    FROM ({{star_join}}) GROUP BY ROLLUP (precinct_name, sector_name, beat) HAVING count(*) > 0
)
SELECT place.*, coalesce(place.records / parent.records, 1) AS share_of_parent
FROM places place LEFT JOIN places parent ON parent.depth = place.depth - 1
    AND (parent.depth < 1 OR parent.precinct_name IS NOT DISTINCT FROM place.precinct_name)
    AND (parent.depth < 2 OR parent.sector_name IS NOT DISTINCT FROM place.sector_name)
