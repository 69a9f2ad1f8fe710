WITH raw_rows AS ({{_gated_arrivals}}), joined AS ({{_stored_form}})
SELECT incident_year, {{_headline_figures}} FROM ({{_default_filters}}) GROUP BY incident_year
