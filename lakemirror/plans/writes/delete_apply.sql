SELECT stored.*
FROM lake_trade_order stored
ANTI JOIN last_change_by_id c
    ON db = 'mall' AND tb = 'trade_order' AND op = 'DELETE' AND c.dt = stored.dt AND pk = stored.id
