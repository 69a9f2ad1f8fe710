WITH loads AS (
    SELECT incident_year, count(*) AS n, count(*) OVER (PARTITION BY incident_year) AS officers,
        row_number() OVER (PARTITION BY incident_year ORDER BY count(*) DESC) AS place
    FROM incidents WHERE incident_year IS NOT NULL AND officer_id <> 'None' GROUP BY incident_year, officer_id
)
SELECT incident_year, officers, sum(n)::BIGINT AS records,
    sum(n) FILTER (place <= ceil(officers / 10)) / records AS top_tenth_share,
    sum(n * (officers + 1 - 2 * place)) / (officers * records) AS gini
FROM loads GROUP BY incident_year, officers
