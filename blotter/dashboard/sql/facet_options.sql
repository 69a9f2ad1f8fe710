SELECT * FROM ({{facet_values}})
UNION ALL SELECT 'year_min', year_min::VARCHAR, 1 FROM ({{year_bounds}})
UNION ALL SELECT 'year_max', year_max::VARCHAR, 1 FROM ({{year_bounds}})
