SELECT date_trunc('month', incident_date)::DATE AS month, count(*) AS records,
    count(*) FILTER (lag <= 7) AS within_7, count(*) FILTER (lag <= 30) AS within_30,
    count(*) FILTER (lag <= 90) AS within_90,
    avg(lag) AS mean_lag, median(lag) AS median_lag, max(lag) AS max_lag
FROM (SELECT incident_date, created_at::DATE - incident_date AS lag FROM incidents)
WHERE lag IS NOT NULL GROUP BY ALL
