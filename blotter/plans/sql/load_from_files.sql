WITH raw_rows AS (
    SELECT *, [file_id, record_pos] AS arrival FROM ({{_accepted_file_records}})
    QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY file_id, record_pos) = 1
),
loaded AS ({{_stored_form}}),
old_lookups AS (SELECT * FROM ({{_stored_lookups}}) WHERE false),
used_ids AS (SELECT * FROM old_lookups)
SELECT {{_view_columns}}, type_id, precinct_id, sector_id, race_id, gender_id FROM ({{_with_grown_ids}})
