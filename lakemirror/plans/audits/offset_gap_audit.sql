SELECT msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER w - 1 AS missing,
    make_timestamp(lag(epoch_us(msg_time)) OVER w) AS time_before,
    make_timestamp(epoch_us(msg_time)) AS time_after
FROM message
WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
