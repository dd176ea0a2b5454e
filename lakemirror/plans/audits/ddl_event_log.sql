SELECT msg_partition, msg_offset, db, source_table, tb, dt, ts, op AS ddl_kind, ddl_text,
    (SELECT min(d.ts) FROM data_message d
        WHERE d.db = e.db AND d.source_table = e.source_table AND d.ts > e.ts) AS next_data_ts
FROM envelope e
WHERE is_ddl
