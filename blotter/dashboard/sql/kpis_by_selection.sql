WITH joined AS ({{star_join}}), judged AS ({{_default_verdicts}})
SELECT 'default' AS selection, {{_headline_figures}} FROM ({{_default_filters}})
UNION ALL
SELECT 'cleared', {{_headline_figures}} FROM judged WHERE year_ok
UNION ALL
SELECT 'recent_serious', {{_headline_figures}} FROM judged
WHERE incident_year BETWEEN 2020 AND 2024 AND force_level IN (2, 3) AND race_ok AND gender_ok
UNION ALL
SELECT 'two_precincts', {{_headline_figures}} FROM judged
WHERE year_ok AND precinct_name IN ('Harborside', 'Old Kiln') AND gender_name = 'Female'
UNION ALL
SELECT 'before_records', {{_headline_figures}} FROM judged
WHERE incident_year BETWEEN 1990 AND 1991 AND precinct_ok AND race_ok AND gender_ok
