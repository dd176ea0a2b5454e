WITH updated AS (
    SELECT * EXCLUDE (op, event_order) FROM order_change_row
    WHERE op = 'UPDATE'
    QUALIFY row_number() OVER (PARTITION BY dt, id ORDER BY event_order DESC) = 1
)
SELECT * FROM updated
UNION ALL BY NAME
SELECT * FROM lake_trade_order ANTI JOIN updated USING (dt, id)
