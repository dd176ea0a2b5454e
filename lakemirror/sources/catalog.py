"""Read table metadata from the source MySQL servers over JDBC.

The MySQL connector must be on Spark's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemirror.frames import quoted
from lakemirror.functions.mysql_types import spark_type
from lakemirror.operators.schemas import build_nullable_schema

CATALOG_SCHEMA = (
    "db_name string, source_table string, col_name string, col_no int, mysql_type string,"
    " jdbc_type int, is_nullable boolean, is_key boolean"
)

# MySQL data type names keyed by java.sql.Types code. Unlisted types map to OTHER.
JDBC_CODES = {
    -7: ("bit",),
    -6: ("tinyint",),
    -5: ("bigint",),
    -4: ("tinyblob", "blob", "mediumblob", "longblob"),
    -3: ("varbinary",),
    -2: ("binary",),
    -1: ("tinytext", "text", "mediumtext", "longtext", "json"),
    1: ("char", "enum", "set"),
    3: ("decimal",),
    4: ("mediumint", "int"),
    5: ("smallint",),
    7: ("float",),
    8: ("double",),
    12: ("varchar", "year"),
    91: ("date",),
    92: ("time",),
    93: ("datetime", "timestamp"),
}
JDBC_OTHER_CODE = 1111


@dataclass(frozen=True)
class JdbcConnection:
    """JDBC connection settings for a MySQL server.

    Attributes:
        driver: JDBC driver class, needed only if it cannot be inferred from the URL.
        options: extra options passed to the JDBC reader.
    """

    host: str
    port: int
    user: str
    password: str = field(repr=False)
    driver: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, table: str) -> dict[str, str]:
        url = f"jdbc:mysql://{self.host}:{self.port}"
        base_options = {"url": url, "user": self.user, "password": self.password}
        driver_option = {"driver": self.driver} if self.driver else {}
        return {**base_options, **driver_option, **self.options, "dbtable": table}


def read_jdbc_table_schema(
    spark: SparkSession, connection: JdbcConnection, db: str, source_table: str
) -> StructType:
    """Return the schema Spark's JDBC reader infers for a source table, without fetching rows."""
    options = connection.read_options(f"{quoted(db)}.{quoted(source_table)}")
    return spark.read.format("jdbc").options(**options).load().schema


def read_catalog(spark: SparkSession, connection: JdbcConnection) -> DataFrame:
    """Return one ``CATALOG_SCHEMA`` row per column of every table on the server."""
    options = connection.read_options("information_schema.COLUMNS")
    return from_information_schema(spark.read.format("jdbc").options(**options).load())


def from_information_schema(columns: DataFrame) -> DataFrame:
    data_type = F.lower("DATA_TYPE")
    type_cases = [
        F.when(data_type.isin(*names), code) for code, names in JDBC_CODES.items()
    ]
    return columns.select(
        F.col("TABLE_SCHEMA").alias("db_name"),
        F.col("TABLE_NAME").alias("source_table"),
        F.col("COLUMN_NAME").alias("col_name"),
        F.col("ORDINAL_POSITION").cast("int").alias("col_no"),
        F.col("COLUMN_TYPE").cast("string").alias("mysql_type"),
        F.coalesce(*type_cases, F.lit(JDBC_OTHER_CODE)).alias("jdbc_type"),
        (F.col("IS_NULLABLE") == "YES").alias("is_nullable"),
        (F.col("COLUMN_KEY") == "PRI").alias("is_key"),
    )


def source_keys(catalog_df: DataFrame) -> dict[tuple[str, str], tuple[str, ...]]:
    """Return each physical table's primary key columns, ordered by position and then name.

    Tables without a primary key are omitted.
    """
    key_columns_df = catalog_df.filter("is_key").dropna(
        subset=["db_name", "source_table", "col_name"]
    )
    key_names = F.expr(
        "array_distinct(sort_array(collect_set((col_no, col_name))).col_name)"
    )
    table_keys_df = key_columns_df.groupBy("db_name", "source_table").agg(key_names)
    return {(db, table): tuple(key) for db, table, key in table_keys_df.collect()}


def resolve_catalog_types(catalog_df: DataFrame) -> DataFrame:
    """Return the Spark type of every column in the catalog."""
    type_col = spark_type(F.col("mysql_type"), F.col("jdbc_type")).alias("spark_type")
    return catalog_df.select("db_name", "source_table", "col_name", "col_no", type_col)


def get_source_table_schema(
    catalog_df: DataFrame, db: str, source_table: str
) -> StructType:
    """Return the schema of one physical table, in source column order."""
    table_df = catalog_df.filter(
        (F.col("db_name") == db) & (F.col("source_table") == source_table)
    )
    columns = sorted(
        resolve_catalog_types(table_df)
        .select("col_no", "col_name", "spark_type")
        .collect()
    )
    if not columns:
        raise LookupError(f"the catalog has no table {db}.{source_table}")
    return build_nullable_schema((name, type_name) for _, name, type_name in columns)
