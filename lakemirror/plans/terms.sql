-- The terms that all statements share. Times are epoch milliseconds in UTC.
WITH
message AS (
    SELECT msg_partition, msg_offset, msg_time, payload, count(*) AS times_read,
        epoch_us(msg_time) // 1000 AS arrival_ms,
        CAST(make_timestamp(epoch_us(msg_time)) AS DATE) AS arrival_date,
        try(decode(payload)) AS text
    FROM binlog_messages
    GROUP BY msg_partition, msg_offset, msg_time, payload
),
decoded AS (
    -- DuckDB also accepts trailing commas, NaN and Infinity, so look for them outside of strings.
    SELECT * EXCLUDE (text),
        CASE WHEN json_valid(text)
            AND regexp_matches(text, '^\s*\{')
            AND NOT regexp_matches(
                regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN json_transform(text, '{
            "type": "VARCHAR", "database": "VARCHAR", "table": "VARCHAR", "sql": "VARCHAR",
            "ts": "BIGINT", "es": "BIGINT", "isDdl": "BOOLEAN", "pkNames": ["VARCHAR"],
            "data": ["MAP(VARCHAR, VARCHAR)"], "old": ["MAP(VARCHAR, VARCHAR)"],
            "mysqlType": "MAP(VARCHAR, VARCHAR)", "sqlType": "MAP(VARCHAR, INTEGER)"}')
        END AS e
    FROM message
),
envelope AS (
    SELECT * EXCLUDE (e),
        e IS NOT NULL AS parsed,
        e."database" AS db, e."table" AS source_table, e."type" AS msg_type, upper(e."type") AS op,
        e.ts AS ts, e.es AS es, e.isDdl AS is_ddl, e."sql" AS ddl_text, e.pkNames AS key_names,
        e."data" AS images, e."old" AS old_images, e.mysqlType AS types, e.sqlType AS codes,
        regexp_replace(regexp_replace(e."table", '_new$', ''), '_[0-9]+$', '') AS tb,
        nullif(regexp_extract(regexp_replace(e."table", '_new$', ''), '_([0-9]+)$', 1), '') AS dt,
        [e.ts, msg_offset, msg_partition] AS message_order,
        CASE WHEN e."database" IS NULL THEN 'database' WHEN e."table" IS NULL THEN 'table'
            WHEN e.ts IS NULL THEN 'ts' WHEN e."data" IS NULL THEN 'data'
            WHEN e.sqlType IS NULL THEN 'sqlType' WHEN e.mysqlType IS NULL THEN 'mysqlType'
        END AS missing_member
    FROM decoded
),
data_message AS (
    SELECT m.*,
        coalesce(k.setting_value, 'id') AS key_column,
        coalesce(lower(s.setting_value) <> 'delete_insert', false) AS merges_on_read,
        coalesce(lower(r.setting_value) = 'true', false) AS key_ranges
    FROM envelope m
    LEFT JOIN sync_settings k ON k.setting_key = db || '.' || tb || '.primerKey.name'
    LEFT JOIN sync_settings s ON s.setting_key = db || '.' || tb || '.update.strategy'
    LEFT JOIN sync_settings r ON r.setting_key = db || '.' || tb || '.if_rowPartition'
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND missing_member IS NULL
),
declaration AS (
    SELECT *, codes[col_name] AS jdbc_type
    FROM (
        SELECT db, tb, source_table, message_order, codes,
            unnest(map_keys(types)) AS col_name, unnest(map_values(types)) AS mysql_type
        FROM data_message
    )
),
last_message AS (
    SELECT * FROM data_message
    QUALIFY row_number() OVER (PARTITION BY db, source_table ORDER BY message_order DESC) = 1
),
row_image AS (
    SELECT *, image[key_column] AS pk, [ts, msg_offset, msg_partition, pos] AS event_order,
        list_sort([entry FOR entry IN map_entries(image) IF entry.value IS NOT NULL]) AS row_values,
        coalesce(array_to_string([v.key || '=' || v.value FOR v IN row_values], '|'), '') AS row_text
    FROM (
        SELECT msg_partition, msg_offset, msg_time, arrival_ms, arrival_date, db, source_table, tb,
            dt, op, ts, key_column, key_names, merges_on_read, key_ranges, codes,
            CAST(unnest(range(len(images))) AS INTEGER) AS pos,
            unnest(images) AS image, unnest(old_images) AS old_image
        FROM data_message
    )
    WHERE pos IS NOT NULL
),
change AS (SELECT * FROM row_image WHERE pk IS NOT NULL),
change_by_id AS (
    SELECT * REPLACE (image['id'] AS pk) FROM row_image WHERE image['id'] IS NOT NULL
),
order_change AS (SELECT * FROM change_by_id WHERE db = 'mall' AND tb = 'trade_order'),
member_change AS (
    SELECT * REPLACE (image['member_no'] AS pk) FROM row_image
    WHERE db = 'crm' AND tb = 'member' AND image['member_no'] IS NOT NULL
),
stock_change AS (
    SELECT * REPLACE (image['sku_code'] AS pk) FROM row_image
    WHERE db = 'wms' AND tb = 'sku_stock' AND dt IS NULL AND image['sku_code'] IS NOT NULL
),
last_change AS (
    SELECT * FROM change
    QUALIFY row_number() OVER (PARTITION BY db, tb, dt, pk ORDER BY event_order DESC) = 1
),
last_change_by_id AS (
    SELECT * FROM change_by_id
    QUALIFY row_number() OVER (PARTITION BY db, tb, dt, pk ORDER BY event_order DESC) = 1
),
live_row AS (SELECT * FROM last_change WHERE op <> 'DELETE'),
change_pair AS (
    SELECT *, lag(op) OVER w AS previous_op, lag(ts) OVER w AS previous_ts,
        lag(image) OVER w AS previous_image, lag(row_values) OVER w AS previous_values
    FROM change
    WINDOW w AS (PARTITION BY db, tb, dt, pk ORDER BY event_order)
),
order_change_row AS (
    SELECT image['id'] AS id, image['member_no'] AS member_no, image['status'] AS status,
        image['amount'] AS amount, image['item_count'] AS item_count, image['is_gift'] AS is_gift,
        image['remark'] AS remark, image['created_at'] AS created_at, image['paid_at'] AS paid_at,
        image['updated_at'] AS updated_at, image['channel'] AS channel, dt, op, event_order
    FROM order_change
),
member_change_row AS (
    SELECT pk AS member_no, image['nickname'] AS nickname, image['email'] AS email,
        image['city'] AS city, image['birthday'] AS birthday, image['points'] AS points,
        image['prefs'] AS prefs, image['fax'] AS fax, image['updated_at'] AS updated_at,
        image['tier'] AS tier, dt, op, event_order
    FROM member_change
),
stored_row AS (
    SELECT 'mall' AS db, 'trade_order' AS tb, dt, id AS pk, member_no, updated_at,
        concat_ws('|', 'amount=' || amount, 'created_at=' || created_at, 'id=' || id,
            'is_gift=' || is_gift, 'item_count=' || item_count, 'member_no=' || member_no,
            'paid_at=' || paid_at, 'remark=' || remark, 'status=' || status,
            'updated_at=' || updated_at) AS row_text
    FROM lake_trade_order
    UNION ALL
    SELECT 'crm', 'member', NULL, member_no, member_no, updated_at,
        concat_ws('|', 'birthday=' || birthday, 'city=' || city, 'email=' || email, 'fax=' || fax,
            'member_no=' || member_no, 'nickname=' || nickname, 'points=' || points,
            'prefs=' || prefs, 'updated_at=' || updated_at)
    FROM lake_member
),
row_beside_stored_orders AS (
    SELECT s.* FROM stored_row s
    ANTI JOIN order_change c ON s.dt IS NOT DISTINCT FROM c.dt AND s.pk = c.pk
    WHERE s.db = 'mall'
    UNION ALL
    SELECT db, tb, dt, pk, image['member_no'], image['updated_at'], row_text FROM live_row
),
type_mapping AS (
    SELECT mysql_type, jdbc_type,
        CASE WHEN lower(mysql_type) = 'json' THEN 'string'
            WHEN jdbc_type IN (-7, 16) THEN 'boolean'
            WHEN jdbc_type IN (-6, 5) THEN 'int'
            WHEN jdbc_type = 4 THEN if(mysql_type ILIKE '%unsigned%', 'bigint', 'int')
            WHEN jdbc_type = -5 THEN if(mysql_type ILIKE '%unsigned%', 'decimal(20,0)', 'bigint')
            WHEN jdbc_type = 6 THEN 'float'
            WHEN jdbc_type IN (7, 8) THEN 'double'
            WHEN jdbc_type = 91 THEN 'date'
            WHEN jdbc_type IN (92, 93) THEN 'timestamp'
            WHEN jdbc_type IN (-2, -3, -4, 2004) THEN 'binary'
            WHEN jdbc_type IN (2, 3) AND p = 0 AND s = 0 THEN 'decimal(38,18)'
            WHEN jdbc_type IN (2, 3) THEN 'decimal(' || p || ',' || s || ')'
            ELSE 'string'
        END AS spark_type
    FROM (
        SELECT *, regexp_extract_all(regexp_extract(mysql_type, '\(.*\)'), '-?[0-9]+') AS numbers,
            least(coalesce(CAST(numbers[1] AS HUGEINT), 0), 38) AS p,
            least(coalesce(CAST(numbers[2] AS HUGEINT), 0), 38) AS s
        FROM (
            SELECT mysql_type, jdbc_type FROM declaration
            UNION
            SELECT mysql_type, jdbc_type FROM source_columns
        )
    )
)
