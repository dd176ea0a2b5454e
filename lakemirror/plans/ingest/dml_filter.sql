SELECT msg_partition, msg_offset, op, db, source_table, ts
FROM envelope
WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
