(
    WITH joined AS ({{star_join}})
    SELECT 'before' AS moment, (SELECT count(*) FROM joined) AS view_records, {{_headline_figures}}
    FROM ({{_default_filters}})
)
UNION ALL
(
    WITH grown AS ({{dimension_upsert}}),
    joined AS (
        SELECT f.*, t.force_level, p.name AS precinct_name, r.name AS race_name, g.name AS gender_name
        FROM ({{load_star}}) f
        JOIN grown t ON t.lookup = 'incident_types' AND t.id = type_id
        LEFT JOIN grown p ON p.lookup = 'precincts' AND p.id = precinct_id
        LEFT JOIN grown r ON r.lookup = 'races' AND r.id = race_id
        LEFT JOIN grown g ON g.lookup = 'genders' AND g.id = gender_id
    )
    SELECT 'after', (SELECT count(*) FROM joined), {{_headline_figures}} FROM ({{_default_filters}})
)
