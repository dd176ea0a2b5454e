SELECT db, tb, dt, pk,
    last(op ORDER BY event_order) = 'DELETE' AS is_deleted,
    if(last(op ORDER BY event_order) = 'DELETE', max(ts), NULL) AS deleted_ts,
    min(ts) AS first_ts,
    last(row_text ORDER BY op <> 'DELETE', event_order) AS row_text
FROM change
GROUP BY db, tb, dt, pk
