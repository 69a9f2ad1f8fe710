SELECT precinct_name, count(*) AS count FROM ({{filter_facets}}) WHERE precinct_name IS NOT NULL GROUP BY ALL
