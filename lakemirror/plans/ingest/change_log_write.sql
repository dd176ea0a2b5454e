SELECT msg_partition, msg_offset, pos, db, tb, dt, pk, op, ts, row_text FROM change
