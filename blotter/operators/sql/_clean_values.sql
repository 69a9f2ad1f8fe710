-- The rows of raw_rows with their categories cleaned and the nine derived columns added.
WITH stripped AS (
    SELECT raw_rows.* REPLACE (
            regexp_replace(precinct, {{_outer_white_space}}, '', 'g') AS precinct,
            regexp_replace(sector, {{_outer_white_space}}, '', 'g') AS sector,
            regexp_replace(beat, {{_outer_white_space}}, '', 'g') AS beat,
            regexp_replace(subject_race, {{_outer_white_space}}, '', 'g') AS subject_race,
            regexp_replace(subject_gender, {{_outer_white_space}}, '', 'g') AS subject_gender
        ),
        regexp_replace(incident_type, {{_outer_white_space}}, '', 'g') AS incident_type_raw,
        CASE WHEN occured_date_time NOT LIKE '0000%' AND regexp_full_match(
            occured_date_time, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?'
        ) THEN try_cast(occured_date_time[:10] AS DATE) END AS incident_date
    FROM raw_rows
),
titled AS (
    SELECT *, [
        CASE
            WHEN place IN ('-', '') THEN NULL
            WHEN place = 'OOJ' OR lower(place) = 'out of jurisdiction' THEN 'Out of Jurisdiction'
            ELSE array_to_string([
                upper(word[1]) || lower(word[2:])
                FOR word IN regexp_extract_all(place, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')
            ], '')
        END FOR place IN [precinct, sector]
    ] AS places
    FROM stripped
)
SELECT * EXCLUDE (places) REPLACE (
        places[1] AS precinct,
        places[2] AS sector,
        CASE WHEN beat NOT IN ('-', '99', '') THEN beat END AS beat,
        CASE coalesce(subject_race, '')
            WHEN '' THEN 'Not Specified'
            WHEN 'Nat Hawaiian/Oth Pac Islander' THEN 'Native Hawaiian/Other Pacific Islander'
            ELSE subject_race
        END AS subject_race,
        CASE WHEN subject_gender IN ('-', '') THEN 'Unknown' ELSE subject_gender END AS subject_gender
    ),
    CASE WHEN incident_date IS NOT NULL THEN (occured_date_time || 'T00:00')[12:16] END AS incident_time,
    year(incident_date) AS incident_year,
    month(incident_date) AS incident_month,
    dayname(incident_date) AS day_of_week,
    incident_time[:2]::BIGINT AS hour_of_day,
    try_cast(regexp_extract(incident_type_raw, '(?i)level' || {{_white_space}} || '*(\d+)', 1) AS BIGINT)
        AS force_level,
    'Level ' || force_level AS force_level_label
FROM titled
