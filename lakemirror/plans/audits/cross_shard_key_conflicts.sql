SELECT regexp_replace(db, '_[0-9]+$', '') AS logical_db, tb, pk, count(*) AS copies,
    count(DISTINCT row_values) = 1 AS same_values,
    last(db ORDER BY event_order) AS newest_db, last(dt ORDER BY event_order) AS newest_dt
FROM live_row
GROUP BY logical_db, tb, pk
HAVING count(*) > 1
