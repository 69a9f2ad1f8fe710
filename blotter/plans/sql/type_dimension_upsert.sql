SELECT id AS type_id, name AS type_name, force_level FROM ({{dimension_upsert}}) WHERE lookup = 'incident_types'
