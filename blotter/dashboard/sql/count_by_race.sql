SELECT race_name, count(*) AS count FROM ({{filter_facets}}) WHERE race_name IS NOT NULL GROUP BY ALL
