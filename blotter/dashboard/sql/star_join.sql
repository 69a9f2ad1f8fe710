SELECT {{_view_columns}} FROM ({{_named_facts}}) WHERE type_name IS NOT NULL
