SELECT db, tb, dt, pk, row_text
FROM (
    SELECT db, tb, dt, pk, op, event_order, row_text FROM change
    UNION ALL
    SELECT db, tb, dt, old_image[key_column], 'DELETE', event_order, NULL FROM change
    WHERE op = 'UPDATE' AND old_image[key_column] <> pk
)
QUALIFY row_number() OVER (PARTITION BY db, tb, dt, pk ORDER BY event_order DESC) = 1
    AND op <> 'DELETE'
