SELECT field, raw_value, clean_value, count(*) AS records
FROM (
    SELECT 'precinct' AS field, * FROM ({{normalize_precinct}})
    UNION ALL SELECT 'sector', * FROM ({{normalize_sector}})
    UNION ALL SELECT 'beat', * FROM ({{normalize_beat}})
    UNION ALL SELECT 'subject_gender', * FROM ({{normalize_gender}})
    UNION ALL SELECT 'subject_race', * FROM ({{normalize_race}})
)
GROUP BY ALL
