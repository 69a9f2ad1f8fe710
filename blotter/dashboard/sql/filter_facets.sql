WITH joined AS ({{star_join}})
SELECT {{_view_columns}} FROM ({{_default_filters}})
