"""Change volume, timing and lag metrics for sizing and monitoring a sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.functions.times import HOUR_MS, arrival_ms, floor_to_multiple, utc_date
from lakemirror.operators.changes import (
    CHANGE_POSITION,
    ROW_KEY,
    deduplicate_changes,
    event_order,
    is_delete,
)
from lakemirror.operators.envelopes import (
    DELETE,
    INSERT,
    LOGICAL_TABLE,
    MESSAGE_POSITION,
    UPDATE,
    deduplicate_messages,
)

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
LAG_PERCENTILES = (50, 95, 99)


def compute_daily_growth(changes: DataFrame) -> DataFrame:
    """Compute each table's daily change counts by op and its end-of-day live row count.

    Changes are pre-aggregated to one row per row key and day, so each window partition has at most
    one row per day.
    """
    ops_by_column = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}
    daily_key_stats = (
        deduplicate_changes(changes.drop("image"))
        .groupBy(*ROW_KEY, utc_date(F.col("ts")).alias("change_date"))
        .agg(
            *(
                F.count_if(F.col("op") == op).alias(name)
                for name, op in ops_by_column.items()
            ),
            F.max_by((~is_delete()).cast("int"), event_order()).alias("live"),
        )
    )
    was_live = F.lag("live", default=0).over(
        Window.partitionBy(*ROW_KEY).orderBy("change_date")
    )
    cumulative_window = Window.partitionBy(*LOGICAL_TABLE).orderBy("change_date")
    return (
        daily_key_stats.withColumn("growth", F.col("live") - was_live)
        .groupBy(*LOGICAL_TABLE, "change_date")
        .agg(*(F.sum(name).alias(name) for name in (*ops_by_column, "growth")))
        .withColumn("live_rows", F.sum("growth").over(cumulative_window))
        .drop("growth")
    )


def get_top_changed_keys(changes: DataFrame, top_n: int) -> DataFrame:
    """Return each table's ``top_n`` most frequently changed keys and their share of its changes.

    Spark applies the row number limit within each task before shuffling a table's rows together.
    """
    counts = (
        deduplicate_changes(changes.select(*ROW_KEY, *CHANGE_POSITION))
        .groupBy(*ROW_KEY)
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    rank_window = Window.partitionBy(*LOGICAL_TABLE).orderBy(
        F.desc("changes"), "dt", "pk"
    )
    top_keys = counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    totals = counts.groupBy(*LOGICAL_TABLE).agg(F.sum("changes").alias("total"))
    return top_keys.join(totals, list(LOGICAL_TABLE)).selectExpr(
        *LOGICAL_TABLE, "place", "dt", "pk", "changes", "changes / total AS share"
    )


def estimate_distinct_keys(changes: DataFrame) -> DataFrame:
    """Estimate each table's number of distinct changed keys, per day and overall (null date)."""
    # Shard values contain only digits, so the colon is an unambiguous delimiter.
    composite_key = F.expr("coalesce(dt, '') || ':' || pk")
    daily_sketches = (
        deduplicate_changes(changes.select(*ROW_KEY, *CHANGE_POSITION, "ts"))
        .groupBy(*LOGICAL_TABLE, utc_date(F.col("ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.hll_sketch_agg(composite_key, SKETCH_PRECISION).alias("sketch"),
        )
    )
    return (
        daily_sketches.withColumn("change_date", F.expr("explode(array(day, NULL))"))
        .groupBy(*LOGICAL_TABLE, "change_date")
        .agg(
            F.sum("changes").alias("changes"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_keys"),
        )
    )


def compute_lag_quantiles(data_messages: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the max of commit-to-arrival lag per table and day."""
    timestamps = data_messages.select(
        *MESSAGE_POSITION, *LOGICAL_TABLE, "msg_time", "commit_ts"
    )
    lag = arrival_ms() - F.col("commit_ts")
    probabilities = [percent / 100 for percent in LAG_PERCENTILES]
    quantiles = F.percentile_approx(lag, probabilities, QUANTILE_ACCURACY)
    return (
        deduplicate_messages(timestamps.filter("commit_ts IS NOT NULL"))
        .groupBy(*LOGICAL_TABLE, utc_date(arrival_ms()).alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            *(
                quantiles[i].alias(f"p{percent}_ms")
                for i, percent in enumerate(LAG_PERCENTILES)
            ),
            F.max(lag).alias("max_ms"),
        )
    )


def detect_hourly_bursts(
    changes: DataFrame, min_changes: int = 20, factor: float = 5
) -> DataFrame:
    """Count changes per table, op and hour, and flag bursts.

    A burst has at least ``min_changes`` changes and exceeds ``factor`` times the median over the
    active hours of that table and op.
    """
    hour_start = F.timestamp_millis(floor_to_multiple(F.col("ts"), HOUR_MS)).alias(
        "hour_start"
    )
    count = F.col("changes")
    return (
        deduplicate_changes(
            changes.select(*CHANGE_POSITION, *LOGICAL_TABLE, "op", hour_start)
        )
        .groupBy(*LOGICAL_TABLE, "op", "hour_start")
        .agg(F.count(F.lit(1)).alias("changes"))
        .withColumn(
            "usual", F.median(count).over(Window.partitionBy(*LOGICAL_TABLE, "op"))
        )
        .withColumn(
            "is_burst", (count >= min_changes) & (count > factor * F.col("usual"))
        )
    )


def compute_replay_ranges(data_messages: DataFrame, since_ms: int) -> DataFrame:
    """Find the smallest offset range per topic partition covering all changes from ``since_ms`` on.

    Arrival times cannot be used because the broker's clock may not follow event time. The bounds
    are a backfill's starting offset (inclusive) and ending offset (exclusive).
    """
    replay_messages = data_messages.filter(F.col("ts") >= since_ms).select(
        *MESSAGE_POSITION
    )
    return (
        deduplicate_messages(replay_messages)
        .groupBy("msg_partition")
        .agg(
            F.min("msg_offset").alias("starting_offset"),
            (F.max("msg_offset") + 1).alias("ending_offset"),
            F.count(F.lit(1)).alias("data_messages"),
        )
    )
