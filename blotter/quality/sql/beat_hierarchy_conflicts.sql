SELECT beat, precinct_name, sector_name, count(*) AS records,
    first(precinct_name) OVER usual_first AS usual_precinct, first(sector_name) OVER usual_first AS usual_sector,
    count(*) / sum(count(*)) OVER (PARTITION BY beat) AS share
FROM incidents JOIN precincts USING (precinct_id) JOIN sectors USING (sector_id)
WHERE beat IS NOT NULL
GROUP BY beat, precinct_name, sector_name
WINDOW usual_first AS (PARTITION BY beat ORDER BY count(*) DESC, precinct_name, sector_name)
QUALIFY row_number() OVER usual_first > 1
