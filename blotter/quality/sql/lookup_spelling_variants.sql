WITH names AS (
    SELECT lookup, name, count(*) AS records, regexp_replace(lower(name), '[^\p{L}\p{N}]', '', 'g') AS form
    FROM (
        SELECT type_name AS incident_types, precinct_name AS precincts, sector_name AS sectors,
            race_name AS races, gender_name AS genders
        FROM ({{fact_projection}})
    ) UNPIVOT (name FOR lookup IN (COLUMNS(*)))
    GROUP BY lookup, name
),
spelled AS (
    SELECT *, [form] || [
        form[:n] || form[n + 2:] FOR n IN range(length(form))
        IF length(form) >= 5 AND regexp_matches(form[n + 1], '\p{L}')
    ] AS forms
    FROM names WHERE form <> ''
)
SELECT lookup, rare.name, rare.records,
    first(usual.name ORDER BY usual.records DESC, usual.name) AS usual_name, max(usual.records) AS usual_records
FROM spelled rare JOIN spelled usual USING (lookup)
WHERE usual.records >= 5 * rare.records AND list_has_any(rare.forms, usual.forms)
GROUP BY ALL
