SELECT hour_of_day, count(*) AS count FROM ({{filter_facets}}) WHERE hour_of_day IS NOT NULL GROUP BY ALL
