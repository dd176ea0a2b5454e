SELECT db_name, source_table, col_name, col_no, spark_type
FROM source_columns JOIN type_mapping USING (mysql_type, jdbc_type)
