SELECT db, tb, col_name, d.mysql_type, d.jdbc_type, spark_type
FROM (
    SELECT * FROM declaration
    QUALIFY row_number() OVER (PARTITION BY db, tb, col_name ORDER BY message_order DESC) = 1
) d
JOIN type_mapping t
    ON d.mysql_type IS NOT DISTINCT FROM t.mysql_type
    AND d.jdbc_type IS NOT DISTINCT FROM t.jdbc_type
