WITH joined AS ({{star_join}})
SELECT {{_view_columns}} FROM ({{_default_verdicts}})
WHERE force_level IN (2, 3) AND race_ok AND gender_name IN ('Female', 'Male')
