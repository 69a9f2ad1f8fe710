SELECT * FROM ({{_default_verdicts}}) WHERE year_ok AND precinct_ok AND race_ok AND gender_ok
