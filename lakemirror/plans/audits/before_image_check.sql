SELECT msg_partition, msg_offset, pos, db, tb, dt, pk, ts, list_sort(list(name)) AS col_names
FROM (SELECT *, unnest(map_keys(old_image)) AS name FROM change_pair)
WHERE op = 'UPDATE' AND previous_op <> 'DELETE' AND map_contains(previous_image, name)
    AND previous_image[name] IS DISTINCT FROM old_image[name]
GROUP BY ALL
