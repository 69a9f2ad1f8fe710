WITH compared AS (
    SELECT n.uniqueid AS fetched, o.uniqueid AS kept, concat_ws(',',
        CASE WHEN n.incident_num IS DISTINCT FROM o.incident_num THEN 'incident_num' END,
        CASE WHEN n.type_name IS DISTINCT FROM o.type_name THEN 'type_name' END,
        CASE WHEN n.incident_date IS DISTINCT FROM o.incident_date THEN 'incident_date' END,
        CASE WHEN n.incident_time IS DISTINCT FROM o.incident_time THEN 'incident_time' END,
        CASE WHEN n.precinct_name IS DISTINCT FROM o.precinct_name THEN 'precinct_name' END,
        CASE WHEN n.sector_name IS DISTINCT FROM o.sector_name THEN 'sector_name' END,
        CASE WHEN n.beat IS DISTINCT FROM o.beat THEN 'beat' END,
        CASE WHEN n.officer_id IS DISTINCT FROM o.officer_id THEN 'officer_id' END,
        CASE WHEN n.subject_id IS DISTINCT FROM o.subject_id THEN 'subject_id' END,
        CASE WHEN n.race_name IS DISTINCT FROM o.race_name THEN 'race_name' END,
        CASE WHEN n.gender_name IS DISTINCT FROM o.gender_name THEN 'gender_name' END
    ) AS differences
    FROM ({{fact_projection}}) n FULL JOIN ({{_named_facts}}) o ON o.uniqueid = n.uniqueid
)
SELECT coalesce(fetched, kept) AS uniqueid,
    CASE
        WHEN kept IS NULL THEN 'new' WHEN fetched IS NULL THEN 'absent'
        WHEN differences = '' THEN 'unchanged' ELSE 'changed'
    END AS change,
    CASE WHEN change = 'changed' THEN differences END AS changed_fields
FROM compared
