SELECT incident_year, count(*) AS count FROM ({{filter_facets}}) WHERE incident_year IS NOT NULL GROUP BY ALL
