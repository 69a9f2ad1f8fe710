SELECT * FROM ({{_downloaded_records}})
WHERE pull_id NOT IN (SELECT pull_id FROM ({{fetch_outcomes}}) WHERE status = 'failed')
