(
    SELECT * EXCLUDE (op, event_order) FROM order_change_row
    WHERE op = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY event_order[:3], id ORDER BY event_order DESC) = 1
)
UNION ALL BY NAME
SELECT * FROM lake_trade_order
