WITH stated AS (
    SELECT subject_id, 'race' AS attribute, race_name AS value, count(*) AS n
    FROM incidents JOIN races USING (race_id) WHERE race_name NOT IN ('Not Specified', '-') GROUP BY ALL
    UNION ALL
    SELECT subject_id, 'gender', gender_name, count(*)
    FROM incidents JOIN genders USING (gender_id) WHERE gender_name <> 'Unknown' GROUP BY ALL
)
SELECT subject_id, attribute, sum(n)::BIGINT AS known_records, count(*) AS distinct_values,
    first(value ORDER BY n DESC, value) AS main_value, max(n) AS main_records
FROM stated WHERE subject_id <> 'None' GROUP BY ALL HAVING count(*) > 1
