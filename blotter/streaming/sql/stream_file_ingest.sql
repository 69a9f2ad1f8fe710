WITH raw_rows AS (
    SELECT * FROM ({{_accepted_file_records}})
    QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY file_id DESC, record_pos) = 1
)
SELECT {{_cleaned_columns}}, file_id FROM ({{_clean_values}})
