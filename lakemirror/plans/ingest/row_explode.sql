SELECT msg_partition, msg_offset, pos, db, source_table, op, ts, row_text FROM row_image
