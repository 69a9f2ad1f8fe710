SELECT clean_value AS value, count(*) AS records, row_number() OVER (ORDER BY clean_value) AS position
FROM ({{normalize_gender}}) WHERE clean_value NOT IN ('Male', 'Female', 'Unknown') GROUP BY clean_value
