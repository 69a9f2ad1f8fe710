SELECT 'incident_types' AS lookup, type_id AS id, type_name AS name, force_level FROM incident_types
UNION ALL SELECT 'precincts', *, NULL FROM precincts
UNION ALL SELECT 'sectors', *, NULL FROM sectors
UNION ALL SELECT 'races', *, NULL FROM races
UNION ALL SELECT 'genders', *, NULL FROM genders
