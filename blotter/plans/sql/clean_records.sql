WITH raw_rows AS ({{_gated_arrivals}})
SELECT {{_cleaned_columns}} FROM ({{_clean_values}})
