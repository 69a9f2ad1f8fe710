WITH raw_rows AS (SELECT *, TIMESTAMP '2025-01-13 06:00:00' AS run_time FROM ({{_gated_arrivals}}))
SELECT * FROM ({{_facts_after_load}})
