count(*) AS records, count(DISTINCT incident_num) AS distinct_incidents,
count(*) FILTER (force_level = 1) AS level_1,
count(*) FILTER (force_level = 2) AS level_2,
count(*) FILTER (force_level = 3) AS level_3
