WITH joined AS ({{star_join}})
SELECT DISTINCT * FROM (
    SELECT 'level' AS facet, force_level::VARCHAR AS value, dense_rank() OVER (ORDER BY force_level) AS position
    FROM joined
    UNION ALL SELECT 'precinct', precinct_name, dense_rank() OVER (ORDER BY precinct_name) FROM joined
    UNION ALL SELECT 'race', race_name, dense_rank() OVER (ORDER BY race_name) FROM joined
    UNION ALL SELECT 'gender', gender_name, dense_rank() OVER (ORDER BY gender_name) FROM joined
)
WHERE value IS NOT NULL
