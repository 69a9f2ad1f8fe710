-- The rows of texts with the objects that json_text holds, null unless it is an array of nothing else.
SELECT *, CASE WHEN len([o FOR o IN elements IF json_type(o) = 'OBJECT']) = len(elements) THEN elements END AS objects
FROM (
    SELECT *, CASE WHEN json_type(try_cast(json_text AS JSON)) = 'ARRAY'
        THEN json_extract(try_cast(json_text AS JSON), '$[*]') END AS elements
    FROM texts
)
