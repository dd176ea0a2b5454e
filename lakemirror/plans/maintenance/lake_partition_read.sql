SELECT db, tb, dt, pk, row_text FROM row_beside_stored_orders
WHERE db = 'mall' AND (
    tb = 'trade_order' AND dt IN ('20240229', '20240326', '20240329')
    OR tb = 'order_line' AND dt IN ('01', '2'))
