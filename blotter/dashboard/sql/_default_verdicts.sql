-- The rows of joined, and whether each passes the default of each filter.
SELECT *,
    coalesce(incident_year, -1)
        BETWEEN coalesce(min(incident_year) OVER (), 0) AND coalesce(max(incident_year) OVER (), 9999) AS year_ok,
    precinct_name IS NOT NULL OR count(precinct_name) OVER () = 0 AS precinct_ok,
    race_name IS NOT NULL OR count(race_name) OVER () = 0 AS race_ok,
    gender_name IS NOT NULL OR count(gender_name) OVER () = 0 AS gender_ok
FROM joined
