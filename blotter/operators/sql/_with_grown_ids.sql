-- The rows of loaded with the ids that their names have once the lookups have grown.
WITH grown AS ({{_grown_lookups}})
SELECT loaded.*, t.id AS type_id, p.id AS precinct_id, s.id AS sector_id, r.id AS race_id, g.id AS gender_id
FROM loaded
LEFT JOIN grown t ON t.lookup = 'incident_types' AND t.name = type_name
LEFT JOIN grown p ON p.lookup = 'precincts' AND p.name = precinct_name
LEFT JOIN grown s ON s.lookup = 'sectors' AND s.name = sector_name
LEFT JOIN grown r ON r.lookup = 'races' AND r.name = race_name
LEFT JOIN grown g ON g.lookup = 'genders' AND g.name = gender_name
