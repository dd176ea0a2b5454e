"""Lightweight traffic models for cluster sizing and compaction scheduling.

Both models are fitted from integer counts in a single aggregation. They need no iterative training,
and their results are bit-for-bit reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.functions.times import DAY_MS, HOUR_MS, SECOND_MS, floor_div
from lakemirror.operators.changes import (
    CHANGE_POSITION,
    EVENT_ORDER,
    ROW_KEY,
    deduplicate_changes,
    is_delete,
)
from lakemirror.operators.envelopes import (
    LOGICAL_TABLE,
    MESSAGE_POSITION,
    deduplicate_messages,
)
from lakemirror.operators.timeline import Timeline, following, previous
from lakemirror.scratch import materialize

HOURS_PER_DAY = 24

# Messages per hour at which a table's own hourly profile and the global one get equal weight.
SHRINKAGE_PRIOR_MESSAGES = 9

# Columns that applications commonly use for a row's lifecycle state.
STATE_COLUMNS = ("status", "state", "stage")
STATE_BUCKETS = 4096
# Smoothing pseudo-count: the parent's rate counts as this many observations in each child cell.
PRIOR_WEIGHT = 10


def forecast_hourly_volume(
    data_messages: DataFrame, day_start_ms: int, history_days: int
) -> DataFrame:
    """Return ``predicted`` and ``actual`` message counts per table and hour for the given day.

    An hour's baseline is its mean over the previous ``history_days``. With more than three days of
    history, the highest and lowest counts are trimmed so that a one-off bulk update does not skew
    the forecast. Low-volume tables have too few messages for a reliable hourly profile, so theirs
    is shrunk toward the global profile, scaled to the table's volume.
    """
    history_start_ms = day_start_ms - history_days * DAY_MS
    hour = floor_div(F.col("ts") - day_start_ms, HOUR_MS).alias("hour")
    in_range = data_messages.filter(
        F.col("ts").between(history_start_ms, day_start_ms + DAY_MS - 1)
    )
    past_count = F.when(F.col("hour") < 0, F.col("count"))
    total, num_days = F.sum(past_count), history_days
    if history_days > 3:
        min_count = F.when(
            F.count(past_count) == history_days, F.min(past_count)
        ).otherwise(0)
        total = total - F.max(past_count) - min_count
        num_days = history_days - 2
    hourly_counts = (
        deduplicate_messages(in_range.select(*MESSAGE_POSITION, *LOGICAL_TABLE, hour))
        .groupBy(*LOGICAL_TABLE, "hour")
        .count()
        .groupBy(
            *LOGICAL_TABLE,
            F.pmod("hour", F.lit(HOURS_PER_DAY)).cast("int").alias("hour_no"),
        )
        .agg(total.alias("own"), F.expr("sum(IF(hour < 0, 0, count)) AS actual"))
    )
    zero_filled_counts = (
        hourly_counts.groupBy(*LOGICAL_TABLE)
        .agg(
            F.expr(
                "map_from_entries(collect_list((hour_no, struct(own, actual)))) AS by_hour"
            ),
            F.count("own").alias("known_hours"),
        )
        .filter("known_hours > 0")
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_DAY - 1})) AS hour_no")
        .selectExpr(
            *LOGICAL_TABLE,
            "hour_no",
            "coalesce(by_hour[hour_no].actual, 0) AS actual",
            "coalesce(by_hour[hour_no].own, 0) AS own",
        )
        .withColumn("common", F.sum("own").over(Window.partitionBy("hour_no")))
    )
    table_window = Window.partitionBy(*LOGICAL_TABLE)
    volume_share = F.try_divide(
        F.sum("own").over(table_window), F.sum("common").over(table_window)
    )
    scaled_global_mean = (
        F.coalesce(volume_share, F.lit(0.0)) * F.col("common") / num_days
    )
    table_weight = F.col("scaled") / (F.col("scaled") + SHRINKAGE_PRIOR_MESSAGES)
    predicted = table_weight * F.col("own") / num_days + (1 - table_weight) * F.col(
        "scaled"
    )
    return zero_filled_counts.withColumn("scaled", scaled_global_mean).select(
        *LOGICAL_TABLE, "hour_no", "actual", predicted.alias("predicted")
    )


def build_rewrite_examples(
    changes: DataFrame,
    horizon_ms: int = DAY_MS,
    state_columns: Sequence[str] = STATE_COLUMNS,
) -> DataFrame:
    """Build one labeled training example per insert and update.

    The ``rewritten`` label is true if the row changed again within ``horizon_ms``. To avoid leakage,
    the features use no data from after the change: ``state`` is the hash bucket of the row's new
    state, and ``recency`` is the log-scale bucket of the seconds since the row's previous change
    (-1 if there is none).
    """
    state_hash = F.xxhash64(*(F.col("image")[name] for name in state_columns))
    bucketed = changes.withColumn(
        "state", F.pmod(state_hash, F.lit(STATE_BUCKETS))
    ).drop("image")
    recency = f"coalesce(int(log(4, 1 + (ts - previous_ts) / {SECOND_MS})), -1)"
    return (
        Timeline.of(deduplicate_changes(bucketed), ROW_KEY, EVENT_ORDER)
        .scan(previous_ts=previous(F.col("ts")), next_ts=following(F.col("ts")))
        .filter(~is_delete())
        .selectExpr(
            *CHANGE_POSITION,
            *LOGICAL_TABLE,
            "ts",
            "op",
            "state",
            f"{recency} AS recency",
            f"(next_ts - ts <= {horizon_ms:d}) IS TRUE AS rewritten",
        )
    )


@dataclass(frozen=True)
class RewriteModel:
    """Hierarchical model of the rewrite rate by table, op, state and recency.

    Each cell (a combination of feature values) is smoothed toward its parent's rate, so rare and
    unseen cells back off to the table-level estimate. The features are bucketed, which bounds the
    number of cells per table.
    """

    cells: DataFrame

    FEATURES = (*LOGICAL_TABLE, "op", "state", "recency")

    @classmethod
    def fit(cls, examples: DataFrame) -> RewriteModel:
        counts = F.count(F.lit(1)).alias("seen"), F.count_if("rewritten").alias("hits")
        return cls(materialize(examples.groupBy(*cls.FEATURES).agg(*counts)))

    def predict(self, examples: DataFrame) -> DataFrame:
        scored = examples.withColumn("probability", F.lit(0.5))
        smoothed_rate = (
            f"(hits + {PRIOR_WEIGHT} * probability) / (seen + {PRIOR_WEIGHT})"
        )
        for depth in range(len(LOGICAL_TABLE), len(self.FEATURES) + 1):
            group_cols = list(self.FEATURES[:depth])
            counts = self.cells.groupBy(*group_cols).agg(
                *(F.sum(c).alias(c) for c in ("seen", "hits"))
            )
            scored = (
                scored.join(counts, group_cols, "left")
                .withColumn(
                    "probability", F.expr(f"coalesce({smoothed_rate}, probability)")
                )
                .drop("seen", "hits")
            )
        return scored
