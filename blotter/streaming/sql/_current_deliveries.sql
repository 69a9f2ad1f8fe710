-- Each key's first record in the latest batch that holds it, in stored form.
WITH raw_rows AS (
    SELECT * FROM feed_batches WHERE uniqueid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY batch_id DESC, arrival_seq) = 1
)
{{_stored_form}}
