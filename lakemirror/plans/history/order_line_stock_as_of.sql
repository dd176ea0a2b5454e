WITH sale AS (
    SELECT dt, pk, ts, image['sku_code'] AS sku_code FROM change_by_id
    WHERE db = 'mall' AND tb = 'order_line' AND op = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY dt, pk ORDER BY event_order) = 1
),
stock AS (
    SELECT * FROM stock_change
    QUALIFY row_number() OVER (PARTITION BY pk, ts ORDER BY event_order DESC) = 1
)
SELECT sale.*,
    CASE WHEN op IS NULL THEN 'unseen' WHEN op = 'DELETE' THEN 'deleted' ELSE 'live' END
        AS stock_state,
    stock.ts AS stock_ts,
    if(op <> 'DELETE', image['on_hand'], NULL) AS on_hand,
    if(op <> 'DELETE', image['unit_cost'], NULL) AS unit_cost
FROM sale ASOF LEFT JOIN stock ON sale.sku_code = stock.pk AND sale.ts >= stock.ts
