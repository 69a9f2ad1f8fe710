WITH raw_rows AS ({{_accepted_batches}})
SELECT * FROM ({{_facts_after_load}})
