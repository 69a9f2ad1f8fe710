WITH used AS (
    SELECT 'race' AS facet, race_name AS name, force_level FROM ({{star_join}}) WHERE race_name IS NOT NULL
    UNION ALL SELECT 'gender', gender_name, force_level FROM ({{star_join}}) WHERE gender_name IS NOT NULL
)
SELECT facet, name, force_level, coalesce(in_cell, 0) AS observed, observed / of_name AS share,
    of_name * of_level / of_facet AS expected, observed / expected AS ratio
FROM (SELECT facet, count(*) AS of_facet FROM used GROUP BY ALL)
JOIN (SELECT facet, name, count(*) AS of_name FROM used GROUP BY ALL) USING (facet)
JOIN (SELECT facet, force_level, count(*) AS of_level FROM used GROUP BY ALL) USING (facet)
LEFT JOIN (SELECT *, count(*) AS in_cell FROM used GROUP BY ALL) USING (facet, name, force_level)
