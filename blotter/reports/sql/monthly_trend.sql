WITH months AS (
    SELECT precinct_name, date_trunc('month', incident_date)::DATE AS month, count(*) AS records
    FROM ({{_dated_in_precinct}}) GROUP BY ALL
)
SELECT m.precinct_name, m.month, m.records,
    coalesce(max(e.records) FILTER (date_diff('month', e.month, m.month) = 12), 0) AS year_ago_records,
    (m.records - year_ago_records) / nullif(year_ago_records, 0) AS year_change,
    (sum(e.records) FILTER (date_diff('month', e.month, m.month) < 12))::BIGINT AS trailing_12
FROM months m JOIN months e ON e.precinct_name = m.precinct_name AND e.month <= m.month
GROUP BY m.precinct_name, m.month, m.records
