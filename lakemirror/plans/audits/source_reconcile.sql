(
    SELECT sku_code,
        CASE WHEN op IS NULL THEN 'unseen'
            WHEN op = 'DELETE' THEN 'deleted_in_lake'
            WHEN [image['depot'], image['on_hand'], image['reserved'], image['unit_cost']]
                IS DISTINCT FROM [depot, on_hand::VARCHAR, reserved::VARCHAR, unit_cost::VARCHAR]
                THEN 'differs'
            ELSE 'equal'
        END AS verdict,
        ts AS change_ts
    FROM stock_dump LEFT JOIN stock_change ON pk = sku_code AND ts * 1000 <= epoch_us(dumped_at)
    QUALIFY row_number() OVER (PARTITION BY sku_code ORDER BY event_order DESC) = 1
)
UNION ALL
(
    SELECT pk, 'missing_in_source', ts
    FROM stock_change ANTI JOIN stock_dump ON pk = sku_code
    WHERE ts * 1000 <= (SELECT epoch_us(max(dumped_at)) FROM stock_dump)
    QUALIFY row_number() OVER (PARTITION BY pk ORDER BY event_order DESC) = 1 AND op <> 'DELETE'
        AND ts * 1000 < (SELECT epoch_us(min(dumped_at)) FROM stock_dump)
)
