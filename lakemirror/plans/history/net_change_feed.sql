WITH state AS (
    SELECT db, tb, dt, pk,
        last(if(op = 'DELETE', NULL, row_values) ORDER BY event_order)
            FILTER (ts < epoch_ms(TIMESTAMP '2024-04-01')) AS earlier,
        last(if(op = 'DELETE', NULL, row_values) ORDER BY event_order) AS later
    FROM change
    WHERE ts < epoch_ms(TIMESTAMP '2024-04-03')
    GROUP BY db, tb, dt, pk
)
SELECT db, tb, dt, pk,
    CASE WHEN earlier IS NULL THEN 'INSERT' WHEN later IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS net_op,
    array_to_string([v.key || '=' || v.value FOR v IN earlier], '|') AS before_text,
    array_to_string([v.key || '=' || v.value FOR v IN later], '|') AS after_text
FROM state
WHERE earlier IS DISTINCT FROM later
