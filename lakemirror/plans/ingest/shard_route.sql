SELECT db, source_table, tb, dt, count(*) AS messages, CAST(sum(len(images)) AS BIGINT) AS images
FROM data_message
GROUP BY db, source_table, tb, dt
