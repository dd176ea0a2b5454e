SELECT *, median(changes) OVER (PARTITION BY db, tb, op) AS usual,
    changes >= 20 AND changes > 5 * usual AS is_burst
FROM (
    SELECT db, tb, op, date_trunc('hour', epoch_ms(ts)) AS hour_start, count(*) AS changes
    FROM change
    GROUP BY ALL
)
