SELECT db, tb, dt, pk, ts, row_text
FROM change
LEFT JOIN (
    SELECT msg_partition, max(msg_offset) AS skipped_through
    FROM message
    WHERE arrival_date < DATE '2024-04-01'
    GROUP BY msg_partition
) USING (msg_partition)
WHERE skipped_through IS NULL OR msg_offset > skipped_through
QUALIFY row_number() OVER (PARTITION BY db, tb, dt, pk ORDER BY event_order DESC) = 1
    AND op <> 'DELETE'
