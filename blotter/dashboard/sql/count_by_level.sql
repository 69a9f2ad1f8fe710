SELECT force_level, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM ({{filter_facets}}) GROUP BY force_level
