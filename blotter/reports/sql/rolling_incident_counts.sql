SELECT DISTINCT precinct_name, incident_date,
    count(*) OVER (PARTITION BY precinct_name, incident_date) AS records,
    count(*) OVER four_weeks AS records_28d,
    count(DISTINCT nullif(incident_num, 'None')) OVER four_weeks AS incidents_28d,
    count(DISTINCT nullif(officer_id, 'None')) OVER four_weeks AS officers_28d
FROM ({{_dated_in_precinct}})
WINDOW four_weeks AS (PARTITION BY precinct_name ORDER BY incident_date RANGE INTERVAL 27 DAYS PRECEDING)
