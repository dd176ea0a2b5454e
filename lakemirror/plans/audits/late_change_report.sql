WITH arrival AS (
    SELECT *, max({'place': event_order, 'op': op}) OVER (
        PARTITION BY db, tb, dt, pk ORDER BY epoch_us(msg_time)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS ahead
    FROM change
)
SELECT db, tb, count(*) AS changes,
    count(*) FILTER (ahead.place > event_order) AS overtaken,
    count(*) FILTER (ahead.place > event_order AND ahead.op = 'DELETE' AND op <> 'DELETE')
        AS would_revive,
    max(arrival_ms - ts) AS max_lag_ms
FROM arrival
GROUP BY db, tb
