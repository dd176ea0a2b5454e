"""Apply changes from multiple source tables to their mirrors.

Work that scales with the number of changes runs once for all tables: changes are deduplicated by
key and staged in a temporary table with one partition per mirror. One job per mirror then reads
only its own partition, and these jobs run concurrently.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakemirror.frames import run_concurrently
from lakemirror.functions.routing import (
    database_shard,
    logical_database,
    logical_table,
    table_shard,
)
from lakemirror.lake.entries import (
    DAY,
    DB_SHARD,
    IMAGE,
    KEY_RANGE,
    OP,
    ORDER,
    PK,
    TABLE_SHARD,
    keep_latest,
    keep_latest_values,
    with_partial_image_state,
    with_soft_delete_state,
)
from lakemirror.lake.manifest import TableEdit, total_file_bytes
from lakemirror.lake.mirror import Mirror, create_empty_entries
from lakemirror.lake.naming import relative_table_path
from lakemirror.lake.rewrites import IncomingBatch, add_to_helper, delete_insert
from lakemirror.lake.store import Snapshot
from lakemirror.lake.table import ScanBounds, Table
from lakemirror.operators.changes import event_order, is_delete
from lakemirror.operators.envelopes import LOGICAL_TABLE
from lakemirror.operators.schemas import collect_declared_types
from lakemirror.scratch import create_temporary_folder
from lakemirror.settings import SyncOptions

DEFAULT_OPTIONS = SyncOptions()

_ENTRY_KEY = (*LOGICAL_TABLE, DB_SHARD, TABLE_SHARD, PK)

# Writes one mirror's batch of changes.
_WriteFn = Callable[[Mirror, IncomingBatch], TableEdit]


def merge_changes(
    snapshot: Snapshot,
    changes: DataFrame,
    options: SyncOptions = DEFAULT_OPTIONS,
    declarations: DataFrame | None = None,
) -> list[TableEdit]:
    """Apply upserts and deletes using each table's update strategy.

    Conflicts are resolved by event order, so changes may be late, duplicated or replayed. An update
    to an unknown key inserts it. ``declarations`` are data messages with dictionaries that supply
    the mirrors' column types.
    """
    entries = _changes_to_entries(changes, options)
    # Partial images are merged column by column, which is deferred until the columns are known.
    if not options.partial_images:
        deduplicate = keep_latest_values if options.soft_deletes else keep_latest
        entries = deduplicate(entries, _ENTRY_KEY)
    return _deliver(snapshot, entries, options, declarations=declarations)


def append_changes(
    snapshot: Snapshot, changes: DataFrame, options: SyncOptions = DEFAULT_OPTIONS
) -> list[TableEdit]:
    """Append every row image without reading or rewriting existing data."""
    return _deliver(
        snapshot, _changes_to_entries(changes, options), options, _append_entries
    )


def append_to_helpers(
    snapshot: Snapshot, changes: DataFrame, options: SyncOptions = DEFAULT_OPTIONS
) -> list[TableEdit]:
    """Append changes to helper files without deduplicating, to be merged on read or compaction."""
    if options.soft_deletes or options.partial_images:
        raise ValueError(
            "changes that build on earlier ones must be collapsed; use merge_changes"
        )
    return _deliver(
        snapshot, _changes_to_entries(changes, options), options, add_to_helper
    )


def target_database(options: SyncOptions) -> Column:
    """Return the name of the lake database that contains a row's mirror."""
    return logical_database("db") if options.merge_database_shards else F.col("db")


def open_mirror(
    snapshot: Snapshot,
    db: str,
    tb: str,
    options: SyncOptions,
    has_key_ranges: bool = False,
    spans_databases: bool = False,
) -> Mirror:
    """Open the mirror of ``db.tb``, deriving its layout from ``options`` if it is new."""
    date_column = options.tables.date_columns.get(f"{db}.{tb}")
    range_size = options.key_range_size if has_key_ranges and not date_column else None
    partition_column = DAY if date_column else KEY_RANGE if range_size else TABLE_SHARD
    mirror = Mirror.open(
        snapshot,
        db,
        tb,
        [DB_SHARD, partition_column] if spans_databases else [partition_column],
        soft_deletes=options.soft_deletes,
        partial_images=options.partial_images,
        key_range_size=range_size,
        date_column=date_column or None,
    )
    if mirror.spec.soft_deletes != options.soft_deletes:
        raise ValueError(
            f"{mirror.table.name} was created with another setting for deletes"
        )
    if mirror.spec.partial_images != options.partial_images:
        raise ValueError(
            f"{mirror.table.name} was created with another setting for images"
        )
    if spans_databases and DB_SHARD not in mirror.key:
        raise ValueError(
            f"{mirror.table.name} was not created to hold several database shards"
        )
    return mirror


def create_missing_mirrors(
    snapshot: Snapshot, catalog: DataFrame, options: SyncOptions
) -> list[TableEdit]:
    """Create an empty mirror for each keyed logical table in the catalog that has no mirror yet."""
    columns = catalog.withColumns(
        {"db": F.col("db_name"), "tb": logical_table("source_table")}
    )
    tables = columns.groupBy(target_database(options).alias("target"), "tb").agg(
        F.expr(
            "array_distinct(sort_array(collect_set((col_no, col_name))).col_name) AS names"
        ),
        F.bool_or("is_key").alias("has_key"),
        F.bool_or(table_shard("source_table").isNotNull()).alias("is_sharded"),
        F.bool_or(options.tables.has_key_ranges()).alias("has_key_ranges"),
        F.bool_or(target_database(options) != F.col("db")).alias("spans_databases"),
    )
    empty_entries = _changes_to_entries(create_empty_entries(snapshot), options)

    def create_mirror(table: Row) -> TableEdit:
        layout_flags = table.has_key_ranges, table.spans_databases
        mirror = open_mirror(snapshot, table.target, table.tb, options, *layout_flags)
        mirror = mirror.with_columns(filter(None, table.names), table.is_sharded)
        return mirror.table.widened(
            mirror.spread_images(empty_entries).schema
        ).unchanged()

    return [
        create_mirror(table)
        for table in tables.filter("has_key").dropna(subset=["target", "tb"]).collect()
        if relative_table_path(table.target, table.tb) not in snapshot.states
        if options.only_tables is None
        or (table.target, table.tb) in options.only_tables
    ]


def _append_entries(mirror: Mirror, incoming: IncomingBatch) -> TableEdit:
    return mirror.append(incoming.entries, incoming.size)


def _changes_to_entries(changes: DataFrame, options: SyncOptions) -> DataFrame:
    db_shard = (
        database_shard("db")
        if options.merge_database_shards
        else F.expr("string(NULL)")
    )
    image = (
        F.col("image") if options.soft_deletes else F.when(~is_delete(), F.col("image"))
    )
    entries = changes.select(
        target_database(options).alias("db"),
        "tb",
        db_shard.alias(DB_SHARD),
        TABLE_SHARD,
        F.col("pk").alias(PK),
        F.col("op").alias(OP),
        event_order().alias(ORDER),
        image.alias(IMAGE),
        options.tables.merges_on_read().alias("merges_on_read"),
        options.tables.has_key_ranges().alias("has_key_ranges"),
    )
    if options.partial_images:
        return with_partial_image_state(entries)
    return with_soft_delete_state(entries) if options.soft_deletes else entries


def _deliver(
    snapshot: Snapshot,
    entries: DataFrame,
    options: SyncOptions,
    write_fn: _WriteFn | None = None,
    declarations: DataFrame | None = None,
) -> list[TableEdit]:
    """Stage ``entries`` and write each mirror's batch with ``write_fn`` or its update strategy."""
    spark = snapshot.spark
    with create_temporary_folder(spark, "staging") as staging_dir:

        def stage_entries() -> Table:
            table = Snapshot(spark, staging_dir.path).table("changes", LOGICAL_TABLE)
            rebalanced = entries.hint(
                "rebalance", *LOGICAL_TABLE, DB_SHARD, TABLE_SHARD
            )
            return table.after(table.write(rebalanced, arranged=True))

        def read_declared_types() -> dict:
            if declarations is None:
                return {}
            return collect_declared_types(
                declarations.withColumn("db", target_database(options))
            )

        staging_table, declared_types = run_concurrently(
            spark, [stage_entries, read_declared_types]
        )

        def write_to_mirror(stats: Row) -> TableEdit:
            table_id = (stats.db, stats.tb)
            shards = stats.shards
            spans_databases = any(shard[DB_SHARD] is not None for shard in shards)
            mirror = (
                open_mirror(
                    snapshot, *table_id, options, stats.has_key_ranges, spans_databases
                )
                .with_types(declared_types.get(table_id, ()))
                .with_columns(
                    stats.names, any(shard.dt is not None for shard in shards)
                )
            )
            files = staging_table.files({table_id})
            batch = mirror.spread_images(staging_table.read(files))
            bounds = _compute_scan_bounds(mirror, batch, shards)
            batch = (
                mirror.combine(batch)
                if options.partial_images and not write_fn
                else batch
            )
            # If a row changes date partition, a helper file there cannot supersede the old version.
            merge_on_read = stats.merges_on_read and not mirror.spec.date_column
            strategy_fn = add_to_helper if merge_on_read else delete_insert
            return (write_fn or strategy_fn)(
                mirror, IncomingBatch(batch, total_file_bytes(files), bounds)
            )

        jobs = [
            partial(write_to_mirror, stats)
            for stats in _collect_mirror_stats(staging_table.read())
        ]
        return run_concurrently(spark, jobs)


def _collect_mirror_stats(entries: DataFrame) -> list[Row]:
    """Return one row per mirror, largest first, with its column names and per-shard key bounds."""
    setting_columns = "merges_on_read", "has_key_ranges"
    shard_stats = entries.groupBy(*_ENTRY_KEY[:-1], *setting_columns).agg(
        F.min(PK).alias("low"),
        F.max(PK).alias("high"),
        F.count("*").alias("rows"),
        F.collect_set(F.map_keys(IMAGE)).alias("name_lists"),
    )
    indexed_names = "transform(name_lists, one -> transform(one, (n, i) -> (i AS place, n AS name)))"
    names_expr = f"array_distinct(sort_array(flatten(collect_set(flatten({indexed_names})))).name)"
    mirror_stats = shard_stats.groupBy(*LOGICAL_TABLE).agg(
        F.collect_list(F.struct(DB_SHARD, TABLE_SHARD, "low", "high")).alias("shards"),
        F.expr(names_expr).alias("names"),
        F.sum("rows").alias("rows"),
        *(F.bool_or(name).alias(name) for name in setting_columns),
    )
    return sorted(mirror_stats.collect(), key=lambda row: -row.rows * len(row.names))


def _compute_scan_bounds(
    mirror: Mirror, entries: DataFrame, shards: list[Row]
) -> ScanBounds:
    """Return the scan bounds that cover stored entries with the same keys as ``entries``.

    Only key-range partitioning requires an extra pass over ``entries``.
    """
    table = mirror.table
    partition_by = table.layout.partition_by
    key_bounds = [(shard.low, shard.high) for shard in shards]
    if DAY in partition_by or not table.files():
        return ScanBounds(PK, key_bounds, partitions=None)
    if KEY_RANGE in partition_by:
        return table.reach_of(entries, PK)
    return ScanBounds(
        PK,
        key_bounds,
        {tuple(shard[name] for name in partition_by) for shard in shards},
    )
