SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM ({{filter_multiselect}}) WHERE incident_year BETWEEN 2018 AND 2023
