WITH judged AS (
    SELECT *, incident_year BETWEEN 2018 AND 2023 AS y, force_level IN (2, 3) AS l,
        precinct_name IN ('Harborside', 'Old Kiln') AS p, gender_name = 'Female' AS g
    FROM ({{star_join}})
),
choices(facet, value, selected, passes_others, incident_num) AS (
    SELECT 'year', incident_year::VARCHAR, y, l AND p AND g, incident_num FROM judged
    UNION ALL SELECT 'level', force_level::VARCHAR, l, y AND p AND g, incident_num FROM judged
    UNION ALL SELECT 'precinct', precinct_name, p, y AND l AND g, incident_num FROM judged
    UNION ALL SELECT 'race', race_name, true, y AND l AND p AND g, incident_num FROM judged
    UNION ALL SELECT 'gender', gender_name, g, y AND l AND p, incident_num FROM judged
)
SELECT facet, value, selected, count(*) FILTER (passes_others) AS records,
    count(DISTINCT incident_num) FILTER (passes_others) AS distinct_incidents
FROM choices WHERE value IS NOT NULL GROUP BY ALL
