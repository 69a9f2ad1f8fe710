WITH keyed AS (
    SELECT *, regexp_full_match(uniqueid, '\d{4}FR-\d+-\d+-\d+') AS well_formed, string_split(uniqueid, '-') AS parts
    FROM ({{_cleaned_download}})
)
SELECT feed_seq, 'malformed' AS problem, uniqueid, NULL::VARCHAR AS key_value, NULL::VARCHAR AS field_value
FROM keyed WHERE NOT well_formed
UNION ALL
SELECT * FROM (
    SELECT feed_seq, unnest(['incident_num', 'officer_id', 'subject_id']), uniqueid,
        unnest(parts[2:]) AS stated, unnest([incident_num, officer_id, subject_id]) AS actual
    FROM keyed WHERE well_formed
    UNION ALL
    SELECT feed_seq, 'year', uniqueid, uniqueid[:4], occured_date_time[:4]
    FROM keyed WHERE well_formed AND incident_date IS NOT NULL
)
WHERE stated IS DISTINCT FROM actual
