WITH stream AS (
    SELECT db, source_table,
        unnest(map_keys(types)) AS col_name, unnest(map_values(types)) AS stream_type
    FROM last_message
),
listed AS (
    SELECT db_name AS db, source_table, col_name, mysql_type AS catalog_type FROM source_columns
),
pair AS (SELECT * FROM stream FULL JOIN listed USING (db, source_table, col_name))
SELECT db, source_table, col_name,
    CASE WHEN [db, source_table] NOT IN (SELECT [db, source_table] FROM listed)
            THEN 'table_not_in_catalog'
        WHEN [db, source_table] NOT IN (SELECT [db, source_table] FROM last_message)
            THEN 'table_not_in_stream'
        WHEN catalog_type IS NULL THEN 'column_not_in_catalog'
        WHEN stream_type IS NULL THEN 'column_not_in_stream'
        ELSE 'type_differs'
    END AS finding,
    stream_type, catalog_type
FROM pair
WHERE lower(stream_type) IS DISTINCT FROM lower(catalog_type)
