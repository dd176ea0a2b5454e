WITH live AS (SELECT * FROM last_change_by_id WHERE op <> 'DELETE'),
line AS (
    SELECT image['order_id'] AS pk, count(*) AS lines FROM live
    WHERE db = 'mall' AND tb = 'order_line'
    GROUP BY ALL
),
payment AS (
    SELECT image['order_id'] AS pk, count(*) AS payments,
        sum(TRY_CAST(regexp_extract(image['amount'], '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(14, 2)))
            AS paid_amount
    FROM live
    WHERE regexp_full_match(db, 'pay_\d+') AND tb = 'payment' AND image['status'] = 'settled'
    GROUP BY ALL
)
SELECT dt, pk AS order_id, image['status'] AS status, coalesce(lines, 0) AS line_count,
    coalesce(payments, 0) AS payment_count, paid_amount
FROM live LEFT JOIN line USING (pk) LEFT JOIN payment USING (pk)
WHERE db = 'mall' AND tb = 'trade_order'
