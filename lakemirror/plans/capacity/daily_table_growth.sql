WITH dated AS (
    SELECT db, tb, op, CAST(epoch_ms(ts) AS DATE) AS change_date,
        CAST(epoch_ms(lead(ts) OVER (PARTITION BY db, tb, dt, pk ORDER BY event_order)) AS DATE)
            AS replaced_on
    FROM change
)
SELECT db, tb, change_date,
    count(*) FILTER (op = 'INSERT') AS inserts,
    count(*) FILTER (op = 'UPDATE') AS updates,
    count(*) FILTER (op = 'DELETE') AS deletes,
    (SELECT count(*) FROM dated v
        WHERE v.db = d.db AND v.tb = d.tb AND v.op <> 'DELETE' AND v.change_date <= d.change_date
            AND coalesce(v.replaced_on > d.change_date, true)) AS live_rows
FROM dated d
GROUP BY db, tb, change_date
