SELECT db, tb, dt, pk, count(*) FILTER (op <> 'DELETE') OVER w AS version_no,
    ts AS valid_from, lead(ts) OVER w AS valid_to, row_text
FROM change_pair
WHERE op = 'DELETE' OR coalesce(previous_op, 'DELETE') = 'DELETE' OR previous_values <> row_values
WINDOW w AS (PARTITION BY db, tb, dt, pk ORDER BY event_order)
QUALIFY op <> 'DELETE'
