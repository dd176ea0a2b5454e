WITH counting AS (
    SELECT c.*
    FROM stock_change c LEFT JOIN stock_dump ON pk = sku_code
    WHERE coalesce(
        ts * 1000 > epoch_us(coalesce(dumped_at, (SELECT min(dumped_at) FROM stock_dump))), true)
    QUALIFY row_number() OVER (PARTITION BY pk ORDER BY event_order DESC) = 1
)
SELECT pk AS sku_code, image['depot'] AS depot, image['on_hand'] AS on_hand,
    image['reserved'] AS reserved, image['unit_cost'] AS unit_cost, 'log' AS origin
FROM counting
WHERE op <> 'DELETE'
UNION ALL
SELECT sku_code, depot, on_hand::VARCHAR, reserved::VARCHAR, unit_cost::VARCHAR, 'dump'
FROM stock_dump ANTI JOIN counting ON pk = sku_code
