-- The rows of old_lookups, and the other names of loaded numbered by first arrival above all used_ids.
SELECT * FROM old_lookups
UNION ALL
SELECT lookup,
    (SELECT coalesce(max(id), 0) FROM used_ids o WHERE o.lookup = named.lookup)
        + row_number() OVER (PARTITION BY lookup ORDER BY arrival),
    name, force_level
FROM (
    SELECT 'incident_types' AS lookup, type_name AS name, min(arrival) AS arrival, min(force_level) AS force_level
    FROM loaded GROUP BY type_name
    UNION ALL SELECT 'precincts', precinct_name, min(arrival), NULL FROM loaded GROUP BY precinct_name
    UNION ALL SELECT 'sectors', sector_name, min(arrival), NULL FROM loaded GROUP BY sector_name
    UNION ALL SELECT 'races', race_name, min(arrival), NULL FROM loaded GROUP BY race_name
    UNION ALL SELECT 'genders', gender_name, min(arrival), NULL FROM loaded GROUP BY gender_name
) named ANTI JOIN old_lookups USING (lookup, name)
WHERE name IS NOT NULL
