SELECT msg_partition, msg_offset, parsed, db, source_table, msg_type, ts,
    CAST(len(images) AS INTEGER) AS image_count,
    CAST(cardinality(types) AS INTEGER) AS column_count
FROM envelope
