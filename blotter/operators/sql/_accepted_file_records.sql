SELECT * FROM ({{json_array_scan}}) QUALIFY bool_and(uniqueid IS NOT NULL) OVER (PARTITION BY file_id)
