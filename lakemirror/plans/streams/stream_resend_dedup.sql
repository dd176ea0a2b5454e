SELECT msg_partition, msg_offset, db, source_table, op, ts,
    count(*) OVER (PARTITION BY payload) AS copies
FROM data_message
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY msg_time, msg_offset, msg_partition) = 1
