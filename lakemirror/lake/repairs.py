"""One-off jobs to bootstrap a table, deduplicate it, or replay quarantined records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import quoted, run_concurrently
from lakemirror.functions.keys import encode_key
from lakemirror.lake.apply import DEFAULT_OPTIONS, merge_changes
from lakemirror.lake.journals import KEYLESS_IMAGES_TABLE
from lakemirror.lake.manifest import TableEdit
from lakemirror.lake.mirror import Mirror
from lakemirror.lake.store import Lake, Snapshot
from lakemirror.lake.table import Table
from lakemirror.operators.changes import CHANGE_COLUMNS
from lakemirror.settings import SyncOptions


def bootstrap_from_dump(
    lake: Lake,
    db: str,
    tb: str,
    dump: DataFrame,
    changes: DataFrame,
    key_column: str,
    read_at: str,
) -> Mirror:
    """Bootstrap an unsharded mirror from a dump taken during writes, then apply ``changes``.

    Each dumped row already reflects the changes up to its ``read_at``. A key missing from the dump
    did not exist when the scan reached it, so all changes from before the dump started are dropped.
    """
    mirror = Mirror.open(lake.snapshot(), db, tb, partition_by=())
    if mirror.table.files():
        raise ValueError(f"{mirror.table.name} already holds rows")
    lake.commit([mirror.load(dump, key_column, read_at)])
    dump_start_ms = dump.agg(F.min(F.unix_millis(read_at))).first()[0]
    catchup_df = (
        changes
        if dump_start_ms is None
        else changes.filter(F.col("ts") > dump_start_ms)
    )
    return Mirror.open(
        lake.write(lambda snapshot: merge_changes(snapshot, catchup_df)), db, tb
    )


def repair_duplicates(
    rows: DataFrame,
    target: Table,
    quarantine: Table,
    key_column: str,
    order_by: Sequence[str],
) -> list[TableEdit]:
    """Deduplicate ``rows`` by partition and key, and overwrite ``target`` with the result.

    Keeps the row with the highest ``order_by`` values, breaking ties on the other columns from left
    to right, and stores each key's row count in ``copies``. Rows with a null key are written to
    ``quarantine``. Pass ``target.read()`` to repair the table in place.
    """
    key = [*target.layout.partition_by, key_column]
    rank_cols = [
        *order_by,
        *(name for name in rows.columns if name not in (*key, *order_by)),
    ]
    rank_cols = [name for name in rank_cols if name != "copies"]
    has_key = F.col(quoted(key_column)).isNotNull()
    deduped_df = (
        rows.filter(has_key)
        .groupBy(*map(quoted, key))
        .agg(
            F.max(F.struct(*map(quoted, rank_cols))).alias("_best"),
            F.expr("count(1) AS copies"),
        )
        .select(*map(quoted, key), "_best.*", "copies")
    )
    writes = [
        lambda: target.overwrite(deduped_df),
        lambda: quarantine.write(rows.filter(~has_key)),
    ]
    return run_concurrently(target.spark, writes)


def replay_keyless_images(
    snapshot: Snapshot, options: SyncOptions = DEFAULT_OPTIONS
) -> list[TableEdit]:
    """Move quarantined images to their mirrors if their key can now be resolved.

    Uses the configured key, falling back to the key columns named in the message. Either way, the
    ``pk`` matches that of a sync keyed by the same columns, so later changes apply to the row.
    """
    quarantine = snapshot.table(KEYLESS_IMAGES_TABLE)
    if not quarantine.files():
        return []

    def get_value(name: Column) -> Column:
        return F.col("image")[name]

    pk = F.coalesce(
        options.tables.key_of(get_value),
        encode_key(F.transform("key_names", get_value)),
    )
    images = quarantine.read().withColumn("pk", pk)
    return [
        *merge_changes(
            snapshot, images.filter("pk IS NOT NULL").select(*CHANGE_COLUMNS), options
        ),
        quarantine.overwrite(images.filter("pk IS NULL").drop("pk")),
    ]
