SELECT c.feed_seq, c.uniqueid, k.feed_seq AS kept_seq,
    1 + row_number() OVER (PARTITION BY c.uniqueid ORDER BY c.feed_seq) AS copy_number,
    concat_ws(',',
        CASE WHEN c.incident_num IS DISTINCT FROM k.incident_num THEN 'incident_num' END,
        CASE WHEN c.incident_type IS DISTINCT FROM k.incident_type THEN 'incident_type' END,
        CASE WHEN c.occured_date_time IS DISTINCT FROM k.occured_date_time THEN 'occured_date_time' END,
        CASE WHEN c.precinct IS DISTINCT FROM k.precinct THEN 'precinct' END,
        CASE WHEN c.sector IS DISTINCT FROM k.sector THEN 'sector' END,
        CASE WHEN c.beat IS DISTINCT FROM k.beat THEN 'beat' END,
        CASE WHEN c.officer_id IS DISTINCT FROM k.officer_id THEN 'officer_id' END,
        CASE WHEN c.subject_id IS DISTINCT FROM k.subject_id THEN 'subject_id' END,
        CASE WHEN c.subject_race IS DISTINCT FROM k.subject_race THEN 'subject_race' END,
        CASE WHEN c.subject_gender IS DISTINCT FROM k.subject_gender THEN 'subject_gender' END
    ) AS differing_fields
FROM feed_records c JOIN ({{_first_arrivals}}) k ON k.uniqueid = c.uniqueid AND k.feed_seq < c.feed_seq
