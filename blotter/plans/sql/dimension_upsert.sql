WITH raw_rows AS ({{_gated_arrivals}}), loaded AS ({{_stored_form}}), old_lookups AS ({{_stored_lookups}}),
used_ids AS ({{_used_ids}})
{{_grown_lookups}}
