SELECT dt, image['status'] AS status, count(*) AS order_count,
    sum(TRY_CAST(regexp_extract(image['amount'], '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(14, 2)))
        AS total_amount
FROM last_change_by_id
WHERE db = 'mall' AND tb = 'trade_order' AND op <> 'DELETE'
GROUP BY ALL
