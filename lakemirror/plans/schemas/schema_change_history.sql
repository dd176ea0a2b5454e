WITH pair AS (
    SELECT *, lag(types) OVER (PARTITION BY db, source_table ORDER BY message_order) AS former
    FROM data_message
    QUALIFY former IS NOT NULL
)
SELECT msg_partition, msg_offset, col_name, db, source_table, ts,
    CASE WHEN NOT map_contains(former, col_name) THEN 'added'
        WHEN NOT map_contains(types, col_name) THEN 'dropped'
        ELSE 'retyped'
    END AS change_kind,
    former[col_name] AS old_type, types[col_name] AS new_type
FROM (SELECT *, unnest(list_distinct(map_keys(former) || map_keys(types))) AS col_name FROM pair)
WHERE old_type IS DISTINCT FROM new_type
