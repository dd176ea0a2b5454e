"""Streaming jobs that run alongside the sync: topic monitors, reporting tables and followers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.frames import conform_to_schema
from lakemirror.functions.images import row_text
from lakemirror.functions.times import arrival_ms, epoch_ms
from lakemirror.lake.apply import merge_changes
from lakemirror.lake.compaction import BOUNDED_SIZE_TARGET, compact
from lakemirror.lake.naming import relative_table_path
from lakemirror.lake.store import Lake
from lakemirror.operators.changes import (
    CHANGE_POSITION,
    deduplicate_changes,
    is_delete,
    get_latest_changes,
    read_table_changes,
)
from lakemirror.operators.envelopes import INSERT
from lakemirror.plans.common import (
    ORDER_SCHEMA,
    load_orders,
    new_lake,
    read_order_changes,
)
from lakemirror.scratch import materialize, generate_unique_path
from lakemirror.sources.capture import Capture
from lakemirror.streaming.follow import DELIVERY_COLUMN, Follower
from lakemirror.streaming.monitors import (
    IntakeMetrics,
    ResendDeduplicator,
    SilenceMonitor,
)
from lakemirror.streaming.orders import ORDER_LINES, ORDERS, OrderTotals, WideOrders


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input rows, messages, changes and affected tables per 20-second window."""
    capture = Capture(spark, data_dir)
    return IntakeMetrics(capture.table_settings()).catch_up(
        capture.topic, new_lake(spark)
    )


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate envelopes that the producer resends under new offsets, storing each once."""
    return ResendDeduplicator().catch_up(
        Capture(spark, data_dir).topic, new_lake(spark)
    )


def stream_table_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stalled producers by finding gaps of more than 30 minutes in a table's messages."""
    return SilenceMonitor().catch_up(Capture(spark, data_dir).topic, new_lake(spark))


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order counts and amounts per shard and status across updates and deletes."""
    return OrderTotals().catch_up(Capture(spark, data_dir).topic, new_lake(spark))


def stream_order_payment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a denormalized order table from three changing, differently sharded tables."""
    return WideOrders().catch_up(Capture(spark, data_dir).topic, new_lake(spark))


def _create_follower(lake: Lake, table: str, **follower_options: bool) -> Follower:
    checkpoint = generate_unique_path(lake.spark, "follower")
    return Follower(
        lake, table, new_lake(lake.spark), table, checkpoint, **follower_options
    )


def lake_follow_appends(
    spark: SparkSession, data_dir: str, compact_at: str = "2024-04-01"
) -> DataFrame:
    """Return the order lines a follower receives from a table compacted between two appends."""
    messages = Capture(spark, data_dir).messages()
    inserts = read_table_changes(messages, *ORDER_LINES, "msg_time").filter(
        F.col("op") == INSERT
    )
    inserts = materialize(
        deduplicate_changes(
            inserts.select(*CHANGE_POSITION, "msg_time", "dt", "pk", "image")
        )
    )
    is_before_cutoff = arrival_ms() < epoch_ms(compact_at)
    lake = new_lake(spark)
    table_name = relative_table_path(*ORDER_LINES)
    follower = _create_follower(lake, table_name)
    for build_edits in (
        lambda table: [table.write(inserts.filter(is_before_cutoff))],
        lambda table: compact(table, target=BOUNDED_SIZE_TARGET).edits,
        lambda table: [table.write(inserts.filter(~is_before_cutoff))],
    ):
        lake.commit(build_edits(lake.table(table_name, ["dt"])))
        follower.catch_up()
    return follower.received().select(*CHANGE_POSITION, "dt", "pk", row_text())


def lake_follow_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a follower receives from the order table across updates and deletes.

    Delivery 0 is the initial table. The deletes emit no rows. Delivery 1 contains every row in the
    files rewritten by the inserts and updates, including unchanged rows.
    """
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    follower = _create_follower(
        lake, relative_table_path(*ORDERS), ignore_deletes=True, ignore_changes=True
    )
    lake.commit([load_orders(lake, capture)])
    follower.catch_up()
    changes = materialize(get_latest_changes(read_order_changes(capture)))
    for predicate in (is_delete(), ~is_delete()):
        lake.commit(merge_changes(lake.snapshot(), changes.filter(predicate)))
    follower.catch_up()
    received = conform_to_schema(
        follower.received(), f"{DELIVERY_COLUMN} bigint, {ORDER_SCHEMA}"
    )
    return received.withColumnRenamed(DELIVERY_COLUMN, "delivery")
