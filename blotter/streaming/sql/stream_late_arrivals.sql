SELECT fetch_date,
    CASE
        WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 7 THEN 'week'
        WHEN age <= 31 THEN 'month' WHEN age <= 365 THEN 'year' ELSE 'older'
    END AS lateness,
    count(*) AS deliveries, count(*) - count(uniqueid) AS null_keys, max(age) AS max_age_days
FROM (SELECT *, fetched_at::DATE AS fetch_date, fetch_date - incident_date AS age FROM ({{_cleaned_deliveries}}))
GROUP BY ALL
