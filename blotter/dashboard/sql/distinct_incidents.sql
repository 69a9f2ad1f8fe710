SELECT count(DISTINCT incident_num) AS distinct_incidents FROM ({{filter_facets}})
