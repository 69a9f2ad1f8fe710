WITH downloads AS (SELECT pull_id, source_id FROM ({{fetch_outcomes}}) WHERE status = 'complete'),
held AS (
    SELECT pull_id, source_id, uniqueid, count(*) AS copies
    FROM ({{_downloaded_records}}) JOIN downloads USING (pull_id, source_id) WHERE uniqueid IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT pull_id, source_id, uniqueid, coalesce(copies, 0) AS copies,
        max(if(copies > 0, pull_id, NULL)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_seen_pull,
        count(copies) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later,
        lag(pull_id) OVER w AS pull_before
    FROM downloads JOIN (SELECT DISTINCT source_id, uniqueid FROM held) USING (source_id)
    LEFT JOIN held USING (pull_id, source_id, uniqueid)
    WINDOW w AS (PARTITION BY source_id, uniqueid ORDER BY pull_id)
)
SELECT pull_id, source_id, uniqueid,
    CASE
        WHEN copies > 1 THEN 'repeated'
        WHEN copies = 0 AND last_seen_pull IS NOT NULL AND later > 0 THEN 'skipped'
        WHEN copies = 0 AND last_seen_pull = pull_before THEN 'withdrawn'
    END AS problem,
    copies, last_seen_pull
FROM grid WHERE problem IS NOT NULL
