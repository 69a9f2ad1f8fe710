SELECT count(*) AS total, count(*) - count(o.uniqueid) AS new, count(o.uniqueid) AS updated
FROM ({{_first_arrivals}}) n LEFT JOIN incidents o ON o.uniqueid = n.uniqueid
