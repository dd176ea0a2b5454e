"""Table maintenance jobs: row counts, compaction, helper folding, bootstrapping and repair."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.commands.compact import run_compaction_request
from lakemirror.frames import (
    conform_to_schema,
    create_local_df,
    run_concurrently,
    string_columns_ddl,
    union_all,
)
from lakemirror.functions.images import row_text
from lakemirror.functions.keys import key_values
from lakemirror.functions.routing import is_table
from lakemirror.functions.times import epoch_ms
from lakemirror.lake import repairs, reports
from lakemirror.lake.apply import merge_changes, append_to_helpers
from lakemirror.lake.entries import is_loaded_row
from lakemirror.lake.erasure import erase_values
from lakemirror.lake.journals import quarantine_keyless
from lakemirror.lake.mirror import (
    Mirror,
    read_all_entries,
    read_all_live_rows,
    create_empty_entries,
    split_base_and_helper_files,
)
from lakemirror.lake.naming import relative_table_path
from lakemirror.lake.rewrites import fold_helper
from lakemirror.operators.changes import (
    CHANGE_POSITION,
    ROW_KEY,
    SHARD_KEY,
    deduplicate_changes,
    is_delete,
    read_changes,
)
from lakemirror.operators.envelopes import parse_envelopes
from lakemirror.operators.sizing import count_rows_per_partition
from lakemirror.plans.common import (
    MEMBER_KEY,
    MEMBERS,
    ORDER_KEY,
    ORDERS,
    STOCK,
    STOCK_KEY,
    load_members,
    load_orders,
    new_lake,
    read_order_changes,
    read_stock_changes,
    with_stored_keys,
)
from lakemirror.settings import SyncOptions, TableSettings
from lakemirror.sources.capture import ORDER_COLUMNS, Capture
from lakemirror.streaming.orders import ORDER_LINES
from lakemirror.streaming.sync import Sync

KEYLESS_ORDERS_TABLE = "_repairs/keyless_orders"


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each lake table, in total (null ``dt``) and per partition."""
    capture = Capture(spark, data_dir)
    counts = {
        "lake_trade_order": count_rows_per_partition(capture.stored_orders(), "dt"),
        "lake_member": count_rows_per_partition(capture.stored_members()),
    }
    return union_all(
        [df.select(F.lit(name).alias("lake_table"), "*") for name, df in counts.items()]
    )


def compact_requests_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each recorded compaction request against a lake of orders and members."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    load_tasks = [partial(load, lake, capture) for load in (load_orders, load_members)]
    lake.commit(run_concurrently(spark, load_tasks))
    requests = sorted(
        capture.compaction_requests().collect(), key=lambda row: row.request_id
    )
    outcomes = [
        (request_id, *run_compaction_request(lake, args))
        for request_id, args in requests
    ]
    return create_local_df(
        spark, outcomes, "request_id bigint, outcome string, rows_rewritten bigint"
    )


def lake_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live rows, tombstones, and active and obsolete files after merging order changes."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    base_snapshot = lake.commit([load_orders(lake, capture)])
    lake.commit(merge_changes(base_snapshot, read_order_changes(capture)))
    return reports.storage_use(lake)


def merge_log_fold(
    spark: SparkSession,
    data_dir: str,
    fold_before: str = "2024-04-03",
    keep_deletes_from: str = "2024-04-01",
) -> DataFrame:
    """Fold merge-on-read helper tables into their base tables and list the entries by kind."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    settings = capture.table_settings()
    changes = read_changes(capture.messages_about(settings.merge_tables), settings)
    changes = deduplicate_changes(changes.filter(settings.merges_on_read()))
    appended_snapshot = lake.commit(
        append_to_helpers(lake.snapshot(), changes, SyncOptions(settings))
    )

    cutoffs_ms = epoch_ms(fold_before), epoch_ms(keep_deletes_from)
    fold_tasks = [
        partial(fold_helper, mirror, *cutoffs_ms)
        for mirror in Mirror.all_in(appended_snapshot)
    ]
    folded_snapshot = lake.commit(run_concurrently(spark, fold_tasks))

    entry_kinds = F.when(is_delete(), "tombstone").otherwise("base"), F.lit("helper")
    entries = [
        mirror.as_changes(mirror.table.read(files)).withColumn("entry_kind", kind)
        for mirror in Mirror.all_in(folded_snapshot)
        for files, kind in zip(
            split_base_and_helper_files(mirror.table.files()), entry_kinds
        )
    ]
    entries = entries or [
        create_empty_entries(folded_snapshot).withColumn("entry_kind", entry_kinds[0])
    ]
    return union_all(entries).select(
        *CHANGE_POSITION, *ROW_KEY, "op", "ts", "entry_kind"
    )


def lake_dedup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored orders to the latest per shard and id; quarantine those without an id."""
    lake = new_lake(spark)
    target = lake.table(relative_table_path(*ORDERS), ["dt"])
    orders = Capture(spark, data_dir).stored_orders()
    quarantine = lake.table(KEYLESS_ORDERS_TABLE)
    edits = repairs.repair_duplicates(
        orders, target, quarantine, ORDER_KEY, ["updated_at"]
    )
    return (
        lake.commit(edits)
        .table(target.name)
        .read()
        .select(*ORDER_COLUMNS, "dt", "copies")
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine keyless images, then replay those that contain the key their message declares."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    envelopes = parse_envelopes(capture.messages(), images=True)
    options = SyncOptions(capture.table_settings())
    lake.commit([quarantine_keyless(lake.snapshot(), envelopes, options.tables)])
    recovered = read_all_live_rows(
        lake.write(lambda snapshot: repairs.replay_keyless_images(snapshot, options))
    )
    return recovered.select(*SHARD_KEY, key_values(), "ts", row_text())


def lake_partition_read(
    spark: SparkSession,
    data_dir: str,
    order_shards: str = "20240229,20240326,20240329",
    line_shards: str = "01,2",
) -> DataFrame:
    """Read selected shards of a merge-on-read table and a key-range table, pruning the rest."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    lake.commit([load_orders(lake, capture)])
    shards_by_table = {
        ORDERS: order_shards.split(","),
        ORDER_LINES: line_shards.split(","),
    }
    settings = TableSettings(
        merge_tables=frozenset([".".join(ORDERS)]),
        key_range_tables=frozenset([".".join(ORDER_LINES)]),
    )
    snapshot = Sync(
        capture.topic, lake, SyncOptions(settings, frozenset(shards_by_table))
    ).backfill()
    entries = [
        m.live_entries(shards_by_table[m.spec.db, m.spec.tb])
        for m in Mirror.all_in(snapshot)
    ]
    return union_all(entries).select(*ROW_KEY, row_text())


def member_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase members deleted at the source from all tables, including the quarantine."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    lake.commit([load_orders(lake, capture)])
    options = SyncOptions(with_stored_keys(capture.table_settings()))
    synced_snapshot = Sync(capture.topic, lake, options).backfill()
    deleted_members = read_all_entries(synced_snapshot).filter(
        is_table(*MEMBERS) & F.isnull("dt") & is_delete()
    )
    erased_snapshot = lake.write(
        lambda snapshot: erase_values(
            snapshot, MEMBER_KEY, deleted_members.select("pk")
        )
    )
    remaining_counts = reports.rows_by_store(erased_snapshot).withColumnRenamed(
        "count", "rows_left"
    )
    counts = (
        reports.rows_by_store(synced_snapshot)
        .join(remaining_counts, ["store", "db", "tb"], "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "store", "db", "tb", "count - rows_left AS rows_erased", "rows_left"
    )


def snapshot_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the stock table from a dump taken during writes, then apply the topic's changes."""
    capture = Capture(spark, data_dir)
    dump = capture.stock_dump()
    mirror = repairs.bootstrap_from_dump(
        new_lake(spark),
        *STOCK,
        dump,
        read_stock_changes(capture),
        STOCK_KEY,
        "dumped_at",
    )
    origin = F.when(is_loaded_row(), "dump").otherwise("log").alias("_origin")
    rows = conform_to_schema(
        mirror.read(origin),
        string_columns_ddl(*dump.drop("dumped_at").columns, "_origin"),
    )
    return rows.withColumnRenamed("_origin", "origin")
