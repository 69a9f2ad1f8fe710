WITH winners AS (
    SELECT w.* REPLACE (coalesce(t.force_level, w.force_level) AS force_level)
    FROM ({{_current_deliveries}}) w LEFT JOIN incident_types t USING (type_name)
)
SELECT {{_view_columns}} FROM winners
UNION ALL
SELECT * FROM ({{star_join}}) ANTI JOIN winners USING (uniqueid)
