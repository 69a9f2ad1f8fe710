WITH rated AS (
    SELECT officer_id, (force_level >= 2)::BIGINT AS serious,
        (sum(serious) OVER everyone - sum(serious) OVER own) / nullif(count(*) OVER everyone - count(*) OVER own, 0)
            AS peer_rate
    FROM ({{star_join}})
    WHERE force_level >= 1 AND incident_year IS NOT NULL AND precinct_name IS NOT NULL AND officer_id <> 'None'
    WINDOW everyone AS (PARTITION BY incident_year, precinct_name),
        own AS (PARTITION BY incident_year, precinct_name, officer_id)
)
SELECT officer_id, count(*) AS records, sum(serious)::BIGINT AS observed_serious,
    sum(peer_rate) AS expected_serious, observed_serious / nullif(expected_serious, 0) AS ratio
FROM rated WHERE peer_rate IS NOT NULL GROUP BY officer_id HAVING count(*) >= 10
