SELECT * FROM ({{_downloaded_records}})
SEMI JOIN (SELECT * FROM ({{fetch_outcomes}}) WHERE status = 'complete' OR records_read >= 15)
    USING (pull_id, source_id)
WHERE record_pos < 15
