SELECT *, stored_rows * batches AS rows_rewritten,
    stored_rows * batches / nullif(changes, 0) AS amplification
FROM (
    SELECT s.dt, stored_rows, count(op) AS changes, count(DISTINCT arrival_ms // 20000) AS batches
    FROM (SELECT dt, count(*) AS stored_rows FROM lake_trade_order GROUP BY dt) s
    LEFT JOIN order_change c ON s.dt = c.dt AND op <> 'INSERT'
    GROUP BY s.dt, stored_rows
)
