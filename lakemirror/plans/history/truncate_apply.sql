WITH truncation AS (
    SELECT db, tb, dt, max(message_order) AS place FROM envelope
    WHERE op = 'TRUNCATE' AND ts IS NOT NULL
    GROUP BY db, tb, dt
)
SELECT c.db, c.tb, c.dt, max(place[1]) AS truncated_ts,
    count(*) FILTER (op <> 'DELETE' AND event_order < place) AS rows_removed,
    count(*) FILTER (op <> 'DELETE' AND (place IS NULL OR event_order > place)) AS rows_left
FROM last_change c
LEFT JOIN truncation t ON c.db = t.db AND c.tb = t.tb AND c.dt IS NOT DISTINCT FROM t.dt
GROUP BY c.db, c.tb, c.dt
