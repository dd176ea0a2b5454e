SELECT epoch_ms(arrival_ms // 20000 * 20000) AS window_start,
    CAST(sum(times_read) AS BIGINT) AS rows_read,
    count(*) AS messages,
    count(db) AS data_messages,
    CAST(coalesce(sum(changes), 0) AS BIGINT) AS changes,
    count(DISTINCT [db, tb]) FILTER (changes > 0) AS tables_touched
FROM message
LEFT JOIN (
    SELECT msg_partition, msg_offset, db, tb, list_count([i[key_column] FOR i IN images]) AS changes
    FROM data_message
) USING (msg_partition, msg_offset)
GROUP BY window_start
