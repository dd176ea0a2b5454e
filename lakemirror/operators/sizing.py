"""Statistics for choosing a table's layout and update strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.functions.casts import parse_text
from lakemirror.functions.times import SECOND_MS, arrival_ms, floor_to_multiple
from lakemirror.operators.changes import CHANGE_POSITION, deduplicate_changes, live_rows
from lakemirror.operators.envelopes import INSERT, LOGICAL_TABLE
from lakemirror.operators.timeline import Timeline, sum_before
from lakemirror.scratch import materialize
from lakemirror.settings import DEFAULT_TRIGGER_SECONDS


def profile_columns(changes: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and max byte length over live rows."""
    value_counts = (
        live_rows(changes)
        .selectExpr(*LOGICAL_TABLE, "explode(image) AS (col_name, value)")
        .groupBy(*LOGICAL_TABLE, "col_name", "value")
        .count()
    )
    column_stats = value_counts.groupBy(*LOGICAL_TABLE, "col_name").agg(
        F.expr("sum(IF(value IS NULL, 0, count)) AS filled"),
        F.count("value").alias("distinct_values"),
        F.max(F.octet_length("value")).alias("max_bytes"),
    )
    # The key is non-null in every live row, so the highest non-null count equals the row count.
    row_count = F.max("filled").over(Window.partitionBy(*LOGICAL_TABLE))
    return column_stats.withColumn("live_rows", row_count).selectExpr(
        *LOGICAL_TABLE,
        "col_name",
        "live_rows",
        "live_rows - filled AS null_rows",
        "distinct_values",
        "max_bytes",
    )


def estimate_rewrite_cost(
    stored: DataFrame,
    changes: DataFrame,
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
) -> DataFrame:
    """Estimate the rows rewritten and the write amplification for each stored ``dt`` partition.

    Assumes that every micro-batch with an update or delete in a partition rewrites all of it.
    """
    batch = floor_to_multiple(arrival_ms(), trigger_seconds * SECOND_MS).alias("batch")
    change_counts = (
        deduplicate_changes(
            changes.filter(F.col("op") != INSERT).select(*CHANGE_POSITION, "dt", batch)
        )
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_distinct("batch").alias("batches"),
        )
    )
    return (
        stored.groupBy("dt")
        .agg(F.count(F.lit(1)).alias("stored_rows"))
        .join(change_counts, "dt", "left")
        .fillna(0, ["changes", "batches"])
        .withColumn("rows_rewritten", F.col("stored_rows") * F.col("batches"))
        .withColumn("amplification", F.try_divide("rows_rewritten", "changes"))
    )


def compute_balanced_key_ranges(
    changes: DataFrame, keys_per_range: int, max_ranges: int
) -> DataFrame:
    """Split each table's distinct live integer keys into ranges whose sizes differ by at most one.

    Keys are ranked exactly because a quantile sketch works on doubles, which cannot distinguish
    adjacent keys above 2^53.
    """
    numeric_key = parse_text(F.col("pk"), "bigint").alias("key")
    keys = (
        live_rows(changes.drop("image"))
        .select(*LOGICAL_TABLE, numeric_key)
        .dropna()
        .distinct()
    )
    timeline = Timeline.of(keys, LOGICAL_TABLE, ["key"])
    totals = materialize(
        timeline.rows.groupBy(*LOGICAL_TABLE).agg(F.count("key").alias("total"))
    )
    range_count_sql = f"least(ceil(total / {keys_per_range:d}), {max_ranges:d})"
    return (
        timeline.scan(smaller=sum_before(F.lit(1)))
        .join(totals, list(LOGICAL_TABLE))
        .withColumn(
            "range_no",
            F.expr(f"int(coalesce(smaller, 0) * {range_count_sql} DIV total) + 1"),
        )
        .groupBy(*LOGICAL_TABLE, "range_no")
        .agg(
            F.min("key").alias("low_key"),
            F.max("key").alias("high_key"),
            F.count("key").alias("key_count"),
        )
    )


def count_rows_per_partition(
    rows: DataFrame, partition_column: str | None = None
) -> DataFrame:
    """Return ``row_count`` per ``dt``, plus a total row with null ``dt``, even for empty tables."""
    if partition_column is None:
        return rows.selectExpr("string(NULL) AS dt", "count(1) AS row_count")
    partition_counts = rows.groupBy(F.col(partition_column).alias("dt")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    total = partition_counts.selectExpr(
        "string(NULL) AS dt", "coalesce(sum(row_count), 0) AS row_count"
    )
    return total.union(partition_counts)
