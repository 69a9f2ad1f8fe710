SELECT feed_seq, uniqueid, incident_num, officer_id, subject_id FROM feed_records
