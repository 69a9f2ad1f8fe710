SELECT coalesce(min(incident_year), 0) AS year_min, coalesce(max(incident_year), 9999) AS year_max FROM ({{star_join}})
