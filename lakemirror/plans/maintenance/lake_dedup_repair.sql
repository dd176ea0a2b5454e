SELECT *, count(*) OVER (PARTITION BY dt, id) AS copies
FROM lake_trade_order
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dt, id
    ORDER BY updated_at DESC NULLS LAST, member_no DESC NULLS LAST, status DESC NULLS LAST,
        amount DESC NULLS LAST, item_count DESC NULLS LAST, is_gift DESC NULLS LAST,
        remark DESC NULLS LAST, created_at DESC NULLS LAST, paid_at DESC NULLS LAST
) = 1
