SELECT DISTINCT incident_num, officer_id FROM incidents WHERE 'None' NOT IN (officer_id, incident_num)
