SELECT * FROM incidents JOIN precincts USING (precinct_id) WHERE incident_date IS NOT NULL
