SELECT lookup, id FROM old_lookups UNION SELECT lookup, id FROM ({{_fact_ids}})
