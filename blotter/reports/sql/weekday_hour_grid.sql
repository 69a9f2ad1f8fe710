WITH hours AS (
    SELECT dayname(DATE '2024-01-01' + (n // 24)::INTEGER) AS day_of_week, n % 24 AS hour_of_day,
        n // 24 + 1 AS weekday_number
    FROM range(168) week(n)
),
used AS (
    SELECT * FROM ({{star_join}}) SEMI JOIN hours USING (day_of_week, hour_of_day) WHERE precinct_name IS NOT NULL
),
grid AS (
    SELECT precinct_name, count(*) AS week_total, unnest((SELECT list(hours) FROM hours), recursive := true)
    FROM used GROUP BY precinct_name
)
SELECT precinct_name, day_of_week, hour_of_day, weekday_number, count(uniqueid) AS records,
    count(*) FILTER (force_level >= 2) AS serious_records, count(uniqueid) / max(week_total) AS share
FROM grid LEFT JOIN used USING (precinct_name, day_of_week, hour_of_day) GROUP BY ALL
