SELECT db, tb, col_name, shards, count(*) AS shards_with_column,
    list_sort(list(DISTINCT lower(mysql_type))) AS type_texts
FROM (
    SELECT db, tb, unnest(map_keys(types)) AS col_name, unnest(map_values(types)) AS mysql_type
    FROM last_message
)
JOIN (SELECT db, tb, count(*) AS shards FROM last_message GROUP BY db, tb) USING (db, tb)
GROUP BY db, tb, col_name, shards
HAVING count(*) < shards OR count(DISTINCT lower(mysql_type)) > 1
