SELECT db, tb, dt, pk, op, ts, msg_partition, msg_offset, pos, row_text FROM last_change
