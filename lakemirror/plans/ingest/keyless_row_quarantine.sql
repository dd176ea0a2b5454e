SELECT msg_partition, msg_offset, pos, db, tb, key_column,
    if(map_contains(image, key_column), 'key_null', 'key_missing') AS reason, row_text
FROM row_image
WHERE pk IS NULL
