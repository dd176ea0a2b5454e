SELECT db, tb, dt, op,
    list_sort(list_distinct(flatten(list(DISTINCT map_keys(types))))) AS col_names,
    count(DISTINCT list_sort(map_entries(types))) AS variants
FROM data_message
WHERE len(images) > 0
GROUP BY db, tb, dt, op
