SELECT * FROM ({{_downloaded_records}})
SEMI JOIN (SELECT * FROM ({{fetch_outcomes}}) WHERE status = 'complete') USING (pull_id, source_id)
