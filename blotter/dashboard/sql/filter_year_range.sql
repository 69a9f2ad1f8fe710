SELECT * FROM ({{star_join}}) WHERE incident_year BETWEEN 2018 AND 2023
