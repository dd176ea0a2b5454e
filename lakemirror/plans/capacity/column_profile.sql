SELECT db, tb, col_name, live_rows, live_rows - count(text) AS null_rows,
    count(DISTINCT text) AS distinct_values, CAST(max(strlen(text)) AS INTEGER) AS max_bytes
FROM (
    SELECT db, tb, unnest(map_keys(image)) AS col_name, unnest(map_values(image)) AS text
    FROM live_row
)
JOIN (SELECT db, tb, count(*) AS live_rows FROM live_row GROUP BY db, tb) USING (db, tb)
GROUP BY db, tb, col_name, live_rows
