SELECT 'lake_trade_order' AS lake_table, dt, count(*) AS row_count FROM lake_trade_order GROUP BY dt
UNION ALL
SELECT 'lake_trade_order', NULL, count(*) FROM lake_trade_order
UNION ALL
SELECT 'lake_member', NULL, count(*) FROM lake_member
