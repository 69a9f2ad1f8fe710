SELECT day_of_week, count(*) AS count FROM ({{filter_facets}}) WHERE day_of_week IS NOT NULL GROUP BY ALL
