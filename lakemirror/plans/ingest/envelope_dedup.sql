SELECT msg_partition, msg_offset, pk, db, tb, dt, op, max(pos) AS pos, count(*) AS images,
    arg_max(row_text, pos) AS row_text
FROM change
GROUP BY msg_partition, msg_offset, pk, db, tb, dt, op
