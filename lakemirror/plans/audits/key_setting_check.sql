SELECT db, tb, key_column, coalesce(key_names, []) AS source_key,
    CAST(sum(len(images)) AS BIGINT) AS images,
    CAST(sum(len([i FOR i IN images IF i[key_column] IS NULL])) AS BIGINT) AS keyless_images,
    CASE coalesce(len(key_names), 0)
        WHEN 0 THEN 'none_declared'
        WHEN 1 THEN if(key_names[1] = key_column, 'agrees', 'differs')
        ELSE 'several_columns'
    END AS verdict
FROM data_message
GROUP BY ALL
