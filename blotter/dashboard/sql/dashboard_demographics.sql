SELECT 'race' AS figure, row_number() OVER (ORDER BY count DESC, race_name) AS position,
    race_name AS name, NULL::BIGINT AS force_level, count AS n
FROM ({{count_by_race}})
UNION ALL
SELECT 'gender', row_number() OVER (ORDER BY gender_name), gender_name, NULL, count FROM ({{count_by_gender}})
UNION ALL
SELECT 'race_level', row_number() OVER (ORDER BY race_name, force_level), * FROM ({{count_by_race_level}})
UNION ALL
SELECT 'gender_level', row_number() OVER (ORDER BY gender_name, force_level), * FROM ({{count_by_gender_level}})
