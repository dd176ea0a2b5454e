SELECT msg_partition, min(msg_offset) AS starting_offset, max(msg_offset) + 1 AS ending_offset,
    count(*) AS data_messages
FROM data_message
WHERE ts >= epoch_ms(TIMESTAMP '2024-04-01')
GROUP BY msg_partition
