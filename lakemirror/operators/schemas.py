"""Schema inference from the type maps included in every data message.

Nearly all messages of a table have the same type maps, so each function here deduplicates on the
maps' raw JSON first and parses only the distinct values. All functions expect data messages parsed
with ``dictionaries=True``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from lakemirror.frames import last_per
from lakemirror.functions.casts import matches_type_family, to_supported_type
from lakemirror.functions.images import changed_column_names
from lakemirror.functions.mysql_types import (
    spark_type,
    parse_column_type,
    value_family,
    value_type,
)
from lakemirror.operators.changes import CHANGE_POSITION, SHARD_KEY
from lakemirror.operators.envelopes import (
    LOGICAL_TABLE,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    PHYSICAL_TABLE,
    deduplicate_messages,
)
from lakemirror.operators.timeline import with_previous
from lakemirror.scratch import materialize


def type_texts(json_column: str = "mysql_types") -> Column:
    return F.expr(f"from_json({json_column}, 'map<string,string>')")


def parse_jdbc_type_codes() -> Column:
    return F.expr("from_json(jdbc_types, 'map<string,int>')")


def build_nullable_schema(columns: Iterable[tuple[str, str]]) -> StructType:
    """Build an all-nullable schema from (name, type) pairs, as messages omit nullability."""
    return StructType(
        [StructField(n, DataType.fromDDL(to_supported_type(t))) for n, t in columns]
    )


def get_latest_column_types(envelopes: DataFrame) -> DataFrame:
    """Return the latest declared type of every column that each logical table has ever had.

    ``col_no`` is the column's position in the last message that declares it, and ``last_seen`` is
    that message's event order.
    """
    declarations = (
        envelopes.groupBy(*LOGICAL_TABLE, "mysql_types", "jdbc_types")
        .agg(F.max(F.struct(*MESSAGE_ORDER)).alias("last_seen"))
        .select(
            "*", F.posexplode(type_texts()).alias("col_no", "col_name", "mysql_type")
        )
        .withColumn("jdbc_type", parse_jdbc_type_codes()[F.col("col_name")])
        .drop("mysql_types", "jdbc_types")
    )
    mysql_type = F.col("mysql_type")
    jdbc_type = F.col("jdbc_type")
    return last_per(
        declarations, [*LOGICAL_TABLE, "col_name"], F.col("last_seen")
    ).select(
        *LOGICAL_TABLE,
        "col_name",
        "col_no",
        "last_seen",
        mysql_type,
        jdbc_type,
        spark_type(mysql_type, jdbc_type).alias("spark_type"),
        value_type(mysql_type, jdbc_type).alias("value_type"),
    )


def collect_declared_types(
    envelopes: DataFrame, type_column: str = "value_type"
) -> dict[tuple[str, str], list[tuple[str, str, tuple[int, ...]]]]:
    """Collect ``(name, type, event order)`` for each logical table's columns, in source order."""
    fields = "col_no", "db", "tb", "col_name", type_column, "last_seen"
    tables = {}
    for _, db, tb, name, type_name, order in sorted(
        get_latest_column_types(envelopes).select(*fields).collect()
    ):
        tables.setdefault((db, tb), []).append((name, type_name, tuple(order)))
    return tables


def infer_table_schemas(envelopes: DataFrame) -> dict[tuple[str, str], StructType]:
    """Infer a Spark schema for each logical table."""
    return {
        table: build_nullable_schema(
            (name, type_name) for name, type_name, _ in columns
        )
        for table, columns in collect_declared_types(envelopes, "spark_type").items()
    }


def get_columns_per_group(envelopes: DataFrame) -> DataFrame:
    """Return the columns to write and the number of distinct type maps per table, shard and op."""
    group_key = [*SHARD_KEY, "op"]
    variants = (
        envelopes.filter("size(images) > 0")
        .select(*group_key, "mysql_types")
        .distinct()
        .select(*group_key, F.sort_array(F.map_entries(type_texts())).alias("entries"))
        .distinct()
    )
    return (
        variants.select(
            *group_key, F.posexplode_outer("entries.key").alias("place", "col_name")
        )
        .groupBy(*group_key)
        .agg(
            F.sort_array(F.collect_set("col_name")).alias("col_names"),
            F.expr("count_if(coalesce(place, 0) = 0) AS variants"),
        )
    )


def parse_mysql_types(envelopes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse each distinct MySQL type string in the messages or the catalog into its components."""
    type_maps = envelopes.select("mysql_types").distinct()
    message_types = type_maps.select(
        F.explode(F.map_values(type_texts())).alias("mysql_type")
    )
    all_types = message_types.union(catalog.select("mysql_type")).dropna().distinct()
    return all_types.select("mysql_type", *parse_column_type(F.col("mysql_type")))


def project_to_strings(envelopes: DataFrame) -> DataFrame:
    """Project each row image to an array of strings.

    The array has one value per column of the logical table, sorted by column name, followed by the
    shard value if there is one.
    """
    # Finding the columns takes a full pass over the messages; materialize to avoid parsing twice.
    messages = materialize(
        deduplicate_messages(
            envelopes.select(*MESSAGE_POSITION, *SHARD_KEY, "mysql_types", "images")
        )
    )
    table_columns = materialize(
        messages.select(*LOGICAL_TABLE, "mysql_types")
        .distinct()
        .select(
            *LOGICAL_TABLE, F.explode_outer(F.map_keys(type_texts())).alias("col_name")
        )
        .groupBy(*LOGICAL_TABLE)
        .agg(F.sort_array(F.collect_set("col_name")).alias("col_names"))
    )
    values_sql = "transform(col_names, name -> image[name]) || IF(dt IS NULL, array(), array(dt))"
    return (
        messages.join(table_columns, list(LOGICAL_TABLE))
        .selectExpr("*", "posexplode(images) AS (pos, image)")
        .selectExpr(*CHANGE_POSITION, *LOGICAL_TABLE, f"{values_sql} AS col_values")
    )


def count_cast_failures(envelopes: DataFrame) -> DataFrame:
    """Count values that don't match their declared type's format, per column and type family."""
    messages = deduplicate_messages(
        envelopes.select(*MESSAGE_POSITION, *LOGICAL_TABLE, "jdbc_types", "images")
    )
    values = (
        messages.select(
            *LOGICAL_TABLE,
            "images",
            F.explode(parse_jdbc_type_codes()).alias("col_name", "code"),
        )
        .withColumn("family", value_family(F.col("code")))
        .filter("family IS NOT NULL")
        .select(
            *LOGICAL_TABLE, "col_name", "family", F.explode("images").alias("image")
        )
        .withColumn("value", F.expr("image[col_name]"))
        .filter("value IS NOT NULL")
    )
    invalid_value = F.when(
        ~matches_type_family(F.col("value"), F.col("family")), F.col("value")
    )
    return (
        values.withColumn("failure", invalid_value)
        .groupBy(*LOGICAL_TABLE, "col_name", "family", "failure")
        .count()
        .groupBy(*LOGICAL_TABLE, "col_name", "family")
        .agg(
            F.sum("count").alias("checked"),
            F.expr("sum(IF(failure IS NULL, 0, count)) AS failed"),
            F.min("failure").alias("least_failed"),
        )
    )


def detect_schema_changes(envelopes: DataFrame) -> DataFrame:
    """Find columns added, dropped or retyped between consecutive messages of a physical table."""
    messages = deduplicate_messages(
        envelopes.select(*PHYSICAL_TABLE, *MESSAGE_ORDER, "mysql_types")
    )
    change_kind = (
        "CASE WHEN before[col_name] IS NULL THEN 'added'"
        " WHEN after[col_name] IS NULL THEN 'dropped' ELSE 'retyped' END"
    )
    before = type_texts("previous.mysql_types")
    after = type_texts()
    return (
        with_previous(
            messages, PHYSICAL_TABLE, MESSAGE_ORDER, ["mysql_types"], MESSAGE_POSITION
        )
        .filter("previous.mysql_types != mysql_types")
        .filter(
            F.sort_array(F.map_entries(before)) != F.sort_array(F.map_entries(after))
        )
        .withColumns({"before": before, "after": after})
        .withColumn("col_name", F.explode(changed_column_names("before", "after")))
        .selectExpr(
            *MESSAGE_POSITION,
            "col_name",
            *PHYSICAL_TABLE,
            "ts",
            f"{change_kind} AS change_kind",
            "before[col_name] AS old_type",
            "after[col_name] AS new_type",
        )
    )


def get_latest_type_maps(envelopes: DataFrame) -> DataFrame:
    """Return the ``types`` map from each physical table's latest message."""
    variants = envelopes.groupBy(*PHYSICAL_TABLE, "tb", "mysql_types").agg(
        F.max(F.struct(*MESSAGE_ORDER)).alias("last_seen")
    )
    latest = last_per(variants, PHYSICAL_TABLE, F.col("last_seen"))
    return latest.select(*PHYSICAL_TABLE, "tb", type_texts().alias("types"))


def detect_catalog_drift(envelopes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find columns that differ between the latest messages and the source catalog."""
    stream_columns = get_latest_type_maps(envelopes).selectExpr(
        *PHYSICAL_TABLE,
        "true AS in_stream",
        "explode_outer(types) AS (col_name, stream_type)",
    )
    catalog_columns = catalog.selectExpr(
        "db_name AS db",
        "source_table",
        "true AS in_catalog",
        "col_name",
        "mysql_type AS catalog_type",
    )
    table_window = Window.partitionBy(*PHYSICAL_TABLE)
    finding = (
        F.when(F.count("in_catalog").over(table_window) == 0, "table_not_in_catalog")
        .when(F.count("in_stream").over(table_window) == 0, "table_not_in_stream")
        .when(F.isnull("in_catalog"), "column_not_in_catalog")
        .when(F.isnull("in_stream"), "column_not_in_stream")
        .when(F.lower("stream_type") != F.lower("catalog_type"), "type_differs")
    )
    return (
        stream_columns.join(catalog_columns, [*PHYSICAL_TABLE, "col_name"], "full")
        .withColumn("finding", finding)
        .select(*PHYSICAL_TABLE, "col_name", "finding", "stream_type", "catalog_type")
        .dropna(subset=["col_name", "finding"])
    )


def find_shard_schema_mismatches(envelopes: DataFrame) -> DataFrame:
    """Find columns missing from some shards of a logical table or typed differently across them."""
    shard_count = F.count(F.lit(1)).over(Window.partitionBy(*LOGICAL_TABLE))
    return (
        get_latest_type_maps(envelopes)
        .withColumn("shards", shard_count)
        .selectExpr(
            *LOGICAL_TABLE, "shards", "explode(types) AS (col_name, mysql_type)"
        )
        .groupBy(*LOGICAL_TABLE, "col_name", "shards")
        .agg(
            F.count(F.lit(1)).alias("shards_with_column"),
            F.sort_array(F.collect_set(F.lower("mysql_type"))).alias("type_texts"),
        )
        .filter("shards_with_column < shards OR size(type_texts) > 1")
    )
