SELECT gender_name, count(*) AS count FROM ({{filter_facets}}) WHERE gender_name IS NOT NULL GROUP BY ALL
