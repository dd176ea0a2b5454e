"""Jobs for row history, point-in-time queries and implicit changes derived from the messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.frames import join_null_safe
from lakemirror.functions.images import row_text
from lakemirror.functions.times import epoch_ms
from lakemirror.lake.apply import merge_changes
from lakemirror.lake.mirror import read_all_entries
from lakemirror.lake.truncations import TRUNCATIONS_TABLE, apply_truncations
from lakemirror.operators import history, implied
from lakemirror.operators.changes import (
    ROW_KEY,
    SHARD_KEY,
    is_delete,
    get_latest_changes,
    live_rows,
    read_changes,
    read_changes_with_before_images,
    read_table_changes,
)
from lakemirror.operators.envelopes import (
    LOGICAL_TABLE,
    MESSAGE_ORDER,
    TRUNCATE,
    prefilter_messages,
    parse_envelopes,
)
from lakemirror.plans.common import read_all_changes, new_lake, read_stock_changes
from lakemirror.settings import SyncOptions
from lakemirror.sources.capture import Capture
from lakemirror.streaming.orders import ORDER_LINES

ROW_HISTORY_TABLE = "_history/row_versions"
POSTS = ("cms", "post")


def table_as_of(
    spark: SparkSession, data_dir: str, instant: str = "2024-04-01"
) -> DataFrame:
    """Return all tables as of ``instant``, for time travel or to roll back a bad write."""
    rows = history.get_rows_as_of(read_all_changes(spark, data_dir), epoch_ms(instant))
    return rows.select(*ROW_KEY, "ts", row_text())


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every row version with its validity interval (SCD Type 2) and read the table back."""
    lake = new_lake(spark)
    versions = history.row_versions(read_all_changes(spark, data_dir))
    snapshot = lake.commit(
        [lake.table(ROW_HISTORY_TABLE, LOGICAL_TABLE).write(versions)]
    )
    versions = snapshot.table(ROW_HISTORY_TABLE).read()
    return versions.select(*ROW_KEY, "version_no", "valid_from", "valid_to", row_text())


def net_change_feed(
    spark: SparkSession,
    data_dir: str,
    since: str = "2024-04-01",
    until: str = "2024-04-03",
) -> DataFrame:
    """Return net inserts, updates and deletes between two timestamps, for downstream consumers."""
    net_changes = history.compute_net_changes(
        read_all_changes(spark, data_dir), epoch_ms(since), epoch_ms(until)
    )
    text_columns = [
        row_text(state).alias(f"{state}_text") for state in ("before", "after")
    ]
    return net_changes.select(*ROW_KEY, "net_op", *text_columns)


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each update, with their before and after values."""
    return history.find_changed_columns(read_all_changes(spark, data_dir))


def partial_image_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct full rows for sources whose updates contain only the changed columns."""
    return history.merge_partial_images(read_all_changes(spark, data_dir)).select(
        *ROW_KEY, row_text()
    )


def key_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live rows, treating a primary key update as also deleting the old key."""
    capture = Capture(spark, data_dir)
    changes = read_changes_with_before_images(
        capture.messages(), capture.table_settings()
    )
    return live_rows(implied.with_key_change_deletes(changes)).select(
        *ROW_KEY, row_text()
    )


def key_lineage_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each primary key change through any later ones to the row's final key."""
    capture = Capture(spark, data_dir)
    return implied.resolve_key_lineage(
        read_changes_with_before_images(capture.messages(), capture.table_settings())
    )


def cascade_delete_propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replies cascade-deleted with an ancestor post, for which the source emits no message."""
    posts = read_table_changes(Capture(spark, data_dir).messages(), *POSTS).filter(
        "dt IS NULL"
    )
    return implied.find_cascaded_deletes(posts, "parent_id").select(
        "pk", "deleted_ancestor", "depth"
    )


def truncate_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lake with TRUNCATE statements applied; count removed and remaining rows per shard."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    messages = capture.messages()
    options = SyncOptions(capture.table_settings())
    candidates = prefilter_messages(messages, [TRUNCATE], ignore_case=True)
    truncations = implied.get_latest_truncations(parse_envelopes(candidates))
    # Keep only each row's latest change, so that a truncation emits a delete for a row if and only
    # if the row was live at that point.
    latest = get_latest_changes(read_changes(messages, options.tables))
    empty_snapshot = lake.snapshot()
    changes, truncations_edit = apply_truncations(
        empty_snapshot, latest, truncations, options
    )
    snapshot = lake.commit(
        [truncations_edit, *merge_changes(empty_snapshot, changes, options)]
    )
    return (
        join_null_safe(
            read_all_entries(snapshot),
            snapshot.table(TRUNCATIONS_TABLE).read(),
            SHARD_KEY,
            "left",
        )
        .groupBy(*SHARD_KEY, F.col("truncation.ts").alias("truncated_ts"))
        .agg(
            F.count_if(F.struct(*MESSAGE_ORDER) == F.col("truncation")).alias(
                "rows_removed"
            ),
            F.count_if(~is_delete()).alias("rows_left"),
        )
    )


def order_line_stock_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sold order line to its stock row as of the time of the sale."""
    capture = Capture(spark, data_dir)
    image = F.col("image")
    order_lines = read_table_changes(
        capture.messages(), *ORDER_LINES, image.sku_code.alias("sku_code")
    )
    sales = history.get_first_inserts(order_lines.drop("image"))
    stock_columns = [
        F.when(~is_delete(), image[name]).alias(name)
        for name in ("on_hand", "unit_cost")
    ]
    stock_state = F.when(is_delete(), "deleted").otherwise("live").alias("kind")
    sales = history.join_as_of(
        sales,
        "sku_code",
        read_stock_changes(capture),
        stock_state,
        F.col("ts"),
        *stock_columns,
    )
    return sales.selectExpr(
        "dt",
        "pk",
        "ts",
        "sku_code",
        "coalesce(state.kind, 'unseen') AS stock_state",
        "state.ts AS stock_ts",
        "state.on_hand",
        "state.unit_cost",
    )
