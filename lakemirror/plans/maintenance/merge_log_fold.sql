WITH entry AS (
    SELECT *, ts < epoch_ms(TIMESTAMP '2024-04-03') AS is_folded FROM change WHERE merges_on_read
)
SELECT msg_partition, msg_offset, pos, db, tb, dt, pk, op, ts,
    CASE WHEN NOT is_folded THEN 'helper' WHEN op = 'DELETE' THEN 'tombstone' ELSE 'base' END
        AS entry_kind
FROM entry
QUALIFY NOT is_folded OR (
    row_number() OVER (PARTITION BY db, tb, dt, pk, is_folded ORDER BY event_order DESC) = 1
    AND (op <> 'DELETE' OR ts >= epoch_ms(TIMESTAMP '2024-04-01'))
)
