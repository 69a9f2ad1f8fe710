SELECT 'kpi' AS figure, unnest(['distinct_incidents', 'level_1', 'level_2', 'level_3']) AS label,
    unnest([distinct_incidents, level_1, level_2, level_3]) AS n, unnest(range(1, 5)) AS position, NULL::DOUBLE AS share
FROM (SELECT {{_headline_figures}} FROM ({{filter_facets}}))
UNION ALL
SELECT 'year', incident_year::VARCHAR, count, row_number() OVER (ORDER BY incident_year), NULL FROM ({{count_by_year}})
UNION ALL
SELECT 'level', force_level::VARCHAR, count, row_number() OVER (ORDER BY force_level), share FROM ({{count_by_level}})
UNION ALL
SELECT 'hour', hour_of_day::VARCHAR, count, row_number() OVER (ORDER BY hour_of_day), NULL FROM ({{count_by_hour}})
UNION ALL
SELECT 'precinct', *, row_number() OVER (ORDER BY count DESC, precinct_name), NULL FROM ({{count_by_precinct}})
UNION ALL
SELECT 'weekday', *, row_number() OVER (ORDER BY count DESC, day_of_week), NULL FROM ({{count_by_weekday}})
