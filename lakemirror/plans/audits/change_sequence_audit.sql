SELECT msg_partition, msg_offset, pos, db, tb, dt, pk,
    CASE op WHEN 'INSERT' THEN 'insert_on_live' ELSE lower(op) || '_after_delete' END AS finding,
    ts, previous_ts
FROM change_pair
WHERE (op = 'INSERT') <> (previous_op = 'DELETE')
