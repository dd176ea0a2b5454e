"""Reconcile the synced rows against other copies of the same data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import join_null_safe, last_per, quoted
from lakemirror.functions.images import row_text, normalize_image
from lakemirror.functions.routing import SHADOW_SUFFIX, logical_database
from lakemirror.operators.changes import (
    EVENT_ORDER,
    ROW_KEY,
    SHARD_KEY,
    event_order,
    is_delete,
    live_rows,
)
from lakemirror.operators.timeline import Timeline, previous
from lakemirror.scratch import materialize


def find_cross_shard_duplicates(changes: DataFrame) -> DataFrame:
    """Find keys that are live in multiple database or table shards, and locate the newest copy."""
    return (
        live_rows(changes)
        .withColumns(
            {"logical_db": logical_database("db"), "contents": normalize_image()}
        )
        .groupBy("logical_db", "tb", "pk")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.min("contents") == F.max("contents")).alias("same_values"),
            F.max_by("db", event_order()).alias("newest_db"),
            F.max_by("dt", event_order()).alias("newest_dt"),
        )
        .filter("copies > 1")
    )


def compute_checksums(rows: DataFrame, bucket_digits: int) -> DataFrame:
    """Compute a row count and a checksum of the values for each shard and key hash bucket.

    The source database can compute the same with MD5, CONV and BIT_XOR, so copies can be compared
    without transferring rows. A mismatch is narrowed down to one of ``16 ** bucket_digits`` buckets.
    """
    bucket = F.substring(F.md5("pk"), 1, bucket_digits).alias("bucket")
    # 15 hex digits fit in a signed 64-bit integer.
    digest = F.conv(F.substring(F.md5(row_text()), 1, 15), 16, 10).cast("bigint")
    return rows.groupBy(*SHARD_KEY, bucket).agg(
        F.count(F.lit(1)).alias("live_rows"), F.bit_xor(digest).alias("checksum")
    )


def compare_with_shadow(changes: DataFrame) -> DataFrame:
    """Compare each shard with its shadow table, row by row. Requires the ``source_table`` column."""
    is_shadow = F.col("source_table").endswith(SHADOW_SUFFIX)
    state = F.struct("ts", F.when(~is_delete(), F.col("image")).alias("image"))
    verdict = (
        F.when(F.isnull("shadow.image") & F.isnull("original.image"), None)
        .when(F.isnull("shadow.image"), "only_original")
        .when(F.isnull("original.image"), "only_shadow")
        .when(
            normalize_image("original.image") == normalize_image("shadow.image"),
            "equal",
        )
        .otherwise("differs")
    )
    compared = materialize(
        changes.groupBy(*ROW_KEY)
        .agg(
            F.max_by(state, F.when(~is_shadow, event_order())).alias("original"),
            F.max_by(state, F.when(is_shadow, event_order())).alias("shadow"),
        )
        .withColumn("verdict", verdict)
        .selectExpr(
            *ROW_KEY, "verdict", "original.ts AS original_ts", "shadow.ts AS shadow_ts"
        )
    )
    paired_shards = materialize(
        compared.groupBy(*SHARD_KEY)
        .agg(F.expr("count(original_ts) > 0 AND count(shadow_ts) > 0 AS has_both"))
        .filter("has_both")
    )
    return join_null_safe(
        compared.filter("verdict IS NOT NULL"), paired_shards, SHARD_KEY, "left_semi"
    )


def compare_with_dump(
    changes: DataFrame, dump: DataFrame, key_column: str, read_at_column: str
) -> DataFrame:
    """Compare each dump row with its key's latest change as of the time the row was read.

    ``changes`` must belong to one unsharded table. Values are compared as strings. A key missing
    from the dump is reported only if it was live and unchanged for the entire duration of the dump.
    """
    value_cols = [
        name for name in dump.columns if name not in (key_column, read_at_column)
    ]
    read_at_us = F.unix_micros(read_at_column)
    dump_start_us, dump_end_us = dump.agg(F.min(read_at_us), F.max(read_at_us)).first()
    ts_us = F.col("ts").cast("decimal(25,0)") * 1000
    before_dump = ts_us < F.lit(dump_start_us)

    change_events = changes.filter(ts_us <= F.lit(dump_end_us)).select(
        "pk",
        *EVENT_ORDER,
        is_delete().alias("is_delete"),
        F.array(*(F.col("image")[name] for name in value_cols)).alias("contents"),
        F.when(~before_dump, F.col("ts")).alias("moment"),
    )
    # Only each key's latest change before the dump matters, plus its latest per timestamp during it.
    change_events = last_per(change_events, ["pk", "moment"], event_order()).select(
        "pk",
        "ts",
        F.lit(False).alias("is_dump"),
        F.struct("ts", "is_delete", "contents", before_dump.alias("before_dump")).alias(
            "change"
        ),
    )
    dump_events = dump.select(
        F.col(quoted(key_column)).cast("string").alias("pk"),
        F.unix_millis(read_at_column).alias("ts"),
        F.lit(True).alias("is_dump"),
        F.array(*(F.col(quoted(name)).cast("string") for name in value_cols)).alias(
            "contents"
        ),
    )
    events = change_events.unionByName(dump_events, allowMissingColumns=True)
    comparison_result = """struct(
        CASE WHEN known IS NULL THEN 'unseen'
             WHEN known.is_delete THEN 'deleted_in_lake'
             WHEN known.contents = contents THEN 'equal'
             ELSE 'differs' END AS verdict,
        known.ts AS change_ts)"""
    missing_result = """IF(last.before_dump AND NOT last.is_delete,
        struct('missing_in_source' AS verdict, last.ts AS change_ts), NULL)"""
    return (
        Timeline.of(events, ["pk"], ["ts", "is_dump"])
        .scan(known=previous(F.col("change")))
        .groupBy("pk")
        .agg(
            F.expr(f"max(IF(is_dump, {comparison_result}, NULL)) AS in_dump"),
            F.max("change").alias("last"),
        )
        .withColumn("result", F.expr(f"coalesce(in_dump, {missing_result})"))
        .filter("result IS NOT NULL")
        .select(F.col("pk").alias(key_column), "result.*")
    )
