SELECT db, tb, dt, pk, ts, row_text
FROM change
WHERE ts < epoch_ms(TIMESTAMP '2024-04-01')
QUALIFY row_number() OVER (PARTITION BY db, tb, dt, pk ORDER BY event_order DESC) = 1
    AND op <> 'DELETE'
