WITH days AS (
    SELECT precinct_name, incident_date, count(*) AS records,
        coalesce(sum(count(*)) OVER baseline, 0) AS summed,
        56 * coalesce(sum(count(*) * count(*)) OVER baseline, 0) - summed * summed AS spread
    FROM ({{_dated_in_precinct}}) GROUP BY precinct_name, incident_date
    WINDOW baseline AS (
        PARTITION BY precinct_name ORDER BY incident_date
        RANGE BETWEEN INTERVAL 56 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT precinct_name, incident_date, records, summed / 56 AS baseline_mean, sqrt(spread) / 56 AS baseline_sd
FROM days
WHERE records >= 5 AND (56 * records - summed) * abs(56 * records - summed) > 9 * spread
