WITH raw_rows AS ({{_accepted_batches}}),
deliveries AS (
    SELECT uniqueid, batch_id, run_time, struct_pack(
        incident_num, incident_type_raw, incident_date, incident_time, precinct, sector, beat,
        officer_id, subject_id, subject_race, subject_gender
    ) AS record
    FROM ({{_clean_values}})
),
openings AS (
    SELECT * FROM deliveries QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY uniqueid ORDER BY batch_id)
)
SELECT uniqueid, row_number() OVER in_turn AS version, batch_id,
    run_time AS valid_from, lead(run_time) OVER in_turn AS valid_to, record.*
FROM openings WINDOW in_turn AS (PARTITION BY uniqueid ORDER BY batch_id)
