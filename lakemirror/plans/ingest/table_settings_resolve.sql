SELECT DISTINCT db, tb, key_column, if(merges_on_read, 'merge', 'delete_insert') AS strategy,
    key_ranges
FROM data_message
