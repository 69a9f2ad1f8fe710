SELECT * EXCLUDE (arrival) FROM ({{_first_arrivals}})
