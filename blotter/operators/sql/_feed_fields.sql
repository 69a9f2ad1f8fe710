object ->> 'uniqueid' AS uniqueid, object ->> 'incident_num' AS incident_num,
object ->> 'incident_type' AS incident_type, object ->> 'occured_date_time' AS occured_date_time,
object ->> 'precinct' AS precinct, object ->> 'sector' AS sector, object ->> 'beat' AS beat,
object ->> 'officer_id' AS officer_id, object ->> 'subject_id' AS subject_id,
object ->> 'subject_race' AS subject_race, object ->> 'subject_gender' AS subject_gender
