SELECT msg_partition, msg_offset, pos, db, tb,
    list_concat([image[name] FOR name IN names], if(dt IS NULL, [], [dt])) AS col_values
FROM row_image
LEFT JOIN (
    SELECT db, tb, list_sort(list(DISTINCT col_name)) AS names FROM declaration GROUP BY db, tb
) USING (db, tb)
