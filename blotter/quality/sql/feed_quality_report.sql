WITH raw_rows AS (SELECT DISTINCT * FROM feed_batches),
flags AS (
    SELECT batch_id, arrival_seq,
        uniqueid IS NULL AS null_key,
        incident_num IS NULL OR officer_id IS NULL OR subject_id IS NULL AS missing_id,
        occured_date_time IS NULL AS missing_time,
        occured_date_time IS NOT NULL AND incident_date IS NULL AS bad_time,
        incident_date > fetched_at::DATE AS future_date,
        force_level IS NULL AS no_force_level,
        precinct IS NULL AS no_precinct,
        beat IS NULL AS no_beat,
        subject_gender NOT IN ('Male', 'Female', 'Unknown') AS odd_gender
    FROM ({{_clean_values}})
)
SELECT batch_id, rule, count(*) AS records, count(*) FILTER (broken) AS violations,
    violations / records AS rate, min(arrival_seq) FILTER (broken) AS first_seq
FROM flags UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (batch_id, arrival_seq))))
GROUP BY batch_id, rule
