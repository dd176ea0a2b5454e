"""Jobs that run each write strategy in isolation: append, copy-on-write, merge-on-read, delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.frames import conform_to_schema, string_columns_ddl
from lakemirror.functions.times import epoch_ms
from lakemirror.lake.apply import append_changes, merge_changes, append_to_helpers
from lakemirror.lake.entries import is_loaded_row
from lakemirror.lake.mirror import Mirror
from lakemirror.operators.changes import (
    is_delete,
    get_last_image_per_message,
    get_latest_changes,
)
from lakemirror.operators.envelopes import INSERT, UPDATE
from lakemirror.plans.common import (
    MEMBER_SCHEMA,
    MEMBERS,
    ORDER_SCHEMA,
    ORDERS,
    load_members,
    load_orders,
    read_member_changes,
    new_lake,
    read_order_changes,
)
from lakemirror.scratch import materialize
from lakemirror.sources.capture import ORDER_COLUMNS, Capture


def _get_latest_inserts(changes: DataFrame) -> DataFrame:
    return get_last_image_per_message(changes.filter(F.col("op") == INSERT)).drop(
        "images"
    )


def insert_append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append inserted orders from all shards to the table without rewriting existing files."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    base_snapshot = lake.commit([load_orders(lake, capture)])
    snapshot = lake.commit(
        append_changes(base_snapshot, _get_latest_inserts(read_order_changes(capture)))
    )
    return conform_to_schema(Mirror.open(snapshot, *ORDERS).read(), ORDER_SCHEMA)


def insert_append_new_columns(
    spark: SparkSession, data_dir: str, second_write_from: str = "2024-03-30"
) -> DataFrame:
    """Append inserted members in two writes, between which the source adds and drops a column."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    snapshot = lake.commit([load_members(lake, capture)])
    inserts = materialize(_get_latest_inserts(read_member_changes(capture)))
    is_before_cutoff = F.col("ts") < epoch_ms(second_write_from)
    for predicate in (is_before_cutoff, ~is_before_cutoff):
        snapshot = lake.commit(append_changes(snapshot, inserts.filter(predicate)))
    return conform_to_schema(Mirror.open(snapshot, *MEMBERS).read(), MEMBER_SCHEMA)


def update_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order updates by rewriting affected files (copy-on-write), so reads need no merge."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    base_snapshot = lake.commit([load_orders(lake, capture)])
    updates = read_order_changes(capture).filter(F.col("op") == UPDATE)
    snapshot = lake.commit(merge_changes(base_snapshot, updates))
    return conform_to_schema(Mirror.open(snapshot, *ORDERS).read(), ORDER_SCHEMA)


def update_merge_on_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append member changes to a helper table and merge them with the unchanged base on read."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    base_snapshot = lake.commit([load_members(lake, capture)])
    snapshot = lake.commit(
        append_to_helpers(
            base_snapshot, read_member_changes(capture).filter("dt IS NULL")
        )
    )
    origin = F.when(is_loaded_row(), "base").otherwise("helper").alias("_origin")
    rows = conform_to_schema(
        Mirror.open(snapshot, *MEMBERS).read(origin), f"{MEMBER_SCHEMA}, _origin string"
    )
    return rows.withColumnRenamed("_origin", "origin")


def delete_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stored orders whose latest change at the source is a delete."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    base_snapshot = lake.commit([load_orders(lake, capture)])
    keys_only = read_order_changes(capture).withColumn(
        "image", F.lit(None).cast("map<string,string>")
    )
    snapshot = lake.commit(
        merge_changes(base_snapshot, get_latest_changes(keys_only).filter(is_delete()))
    )
    return conform_to_schema(
        Mirror.open(snapshot, *ORDERS).read(), string_columns_ddl(*ORDER_COLUMNS, "dt")
    )
