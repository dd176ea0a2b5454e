SELECT msg_partition, msg_offset, pos, col_name, db, tb, dt, pk, ts,
    previous_image[col_name] AS old_value, image[col_name] AS new_value
FROM (
    SELECT *, unnest(list_distinct(map_keys(previous_image) || map_keys(image))) AS col_name
    FROM change_pair
    WHERE op = 'UPDATE' AND previous_op <> 'DELETE'
)
WHERE old_value IS DISTINCT FROM new_value
