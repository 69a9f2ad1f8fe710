WITH raw_rows AS ({{_first_arrivals}})
SELECT {{_view_columns}} FROM ({{_stored_form}})
