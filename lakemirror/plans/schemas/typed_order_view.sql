WITH readable AS (
    SELECT member_no, status, remark, dt,
        regexp_extract(COLUMNS(['id', 'item_count', 'is_gift']), '^-?\d+$'),
        regexp_extract(amount, '^-?\d+(\.\d+)?$') AS amount,
        regexp_extract(COLUMNS('_at$'), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?$')
    FROM lake_trade_order
)
SELECT TRY_CAST(id AS BIGINT) AS id, member_no, status, TRY_CAST(amount AS DECIMAL(12, 2)) AS amount,
    TRY_CAST(item_count AS INTEGER) AS item_count, TRY_CAST(is_gift AS INTEGER) AS is_gift, remark,
    TRY_CAST(regexp_replace(COLUMNS('_at$'), '^0000.*', '') AS TIMESTAMP), dt
FROM readable
