"""Commands that bootstrap, export, count and maintain individual tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from lakemirror.commands.arguments import Arguments, BadArguments
from lakemirror.commands.sync import (
    load_source_catalog,
    parse_sync_arguments,
    build_sync_options,
)
from lakemirror.lake.entries import DAY, KEY_RANGE, TABLE_SHARD
from lakemirror.lake.manifest import TableEdit
from lakemirror.lake.mirror import Mirror
from lakemirror.lake.repairs import replay_keyless_images
from lakemirror.lake.rewrites import cluster_by_key, fold_helper
from lakemirror.settings import DEFAULT_KEY_COLUMN, split_names


def load(spark: SparkSession, argument: str | None) -> dict:
    """Bootstrap a table from an existing snapshot in any format that Spark can read."""
    args = Arguments.parse(argument)
    lake = args.lake(spark)
    key_columns_csv = args.text("keyColumns")
    primary_key = (
        split_names(key_columns_csv)
        if key_columns_csv
        else args.text("keyColumn", DEFAULT_KEY_COLUMN)
    )
    is_sharded = args.flag("ifPartition")
    date_column = args.text("dateColumn")
    range_size = args.count("keyRangeSize") if is_sharded and not date_column else None
    shard_partition_columns = (
        [KEY_RANGE if range_size else TABLE_SHARD] if is_sharded else []
    )
    mirror = Mirror.open(
        lake.snapshot(),
        *args.table(),
        partition_by=[DAY] if date_column else shard_partition_columns,
        key_range_size=range_size,
        date_column=date_column,
        partial_images=args.flag("partialImages"),
        soft_deletes=args.flag("softDeletes"),
    )
    if mirror.table.files():
        raise BadArguments(f"{args.text('table')} already holds rows")
    reader = spark.read.format(args.text("sourceFormat", "parquet"))
    source_df = reader.options(**args.text_map("sourceOptions")).load(
        args.text("sourcePath")
    )
    return {
        "version": lake.commit(
            [mirror.load(source_df, primary_key, args.text("readAt"))]
        ).version
    }


def export(spark: SparkSession, argument: str | None) -> dict:
    """Export a table's live rows to a new directory in any format that Spark can write."""
    args = Arguments.parse(argument)
    snapshot = args.lake(spark).snapshot()
    mirror = Mirror.existing(snapshot, *args.table())
    df = mirror.read(typed=args.flag("typed"))
    writer = df.write.format(args.text("targetFormat", "parquet"))
    writer.partitionBy(*mirror.shard_columns).save(args.required("targetPath"))
    return {"version": snapshot.version}


def count(spark: SparkSession, argument: str | None) -> dict:
    """Count the live rows of a table."""
    args = Arguments.parse(argument)
    return {
        "rows": Mirror.existing(args.lake(spark).snapshot(), *args.table())
        .read()
        .count()
    }


def fold(spark: SparkSession, argument: str | None) -> dict:
    """Merge a helper table into its base table and purge expired tombstones."""
    args = Arguments.parse(argument)
    cutoffs_ms = args.instant("foldBefore"), args.instant("keepDeletesFrom")
    return _run_rewrite_job(
        spark, args, lambda mirror: fold_helper(mirror, *cutoffs_ms)
    )


def cluster(spark: SparkSession, argument: str | None) -> dict:
    """Cluster a table's files by key range so that later updates rewrite fewer files."""
    return _run_rewrite_job(spark, Arguments.parse(argument), cluster_by_key)


def replay(spark: SparkSession, argument: str | None) -> dict:
    """Reprocess quarantined rows using the key columns declared in their messages."""
    args = parse_sync_arguments(argument)
    options = build_sync_options(args, load_source_catalog(spark, args))
    result = args.lake(spark).write(
        lambda snapshot: replay_keyless_images(snapshot, options)
    )
    return {"version": result.version}


def _run_rewrite_job(
    spark: SparkSession, args: Arguments, rewrite_fn: Callable[[Mirror], TableEdit]
) -> dict:
    result = args.lake(spark).write(
        lambda snapshot: [rewrite_fn(Mirror.existing(snapshot, *args.table()))]
    )
    return {"version": result.version}
