"""Handle TRUNCATE statements, which empty a source table without emitting row-level changes.

Each truncation is expanded into a delete for every row in its shard. It is also persisted, because
rows written before the truncation can arrive late.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import union_all
from lakemirror.lake.apply import target_database
from lakemirror.lake.manifest import TableEdit
from lakemirror.lake.mirror import Mirror, Shards
from lakemirror.lake.naming import relative_table_path
from lakemirror.lake.store import Snapshot
from lakemirror.operators.changes import SHARD_KEY, is_delete
from lakemirror.operators.implied import with_truncation_deletes
from lakemirror.settings import SyncOptions

TRUNCATIONS_TABLE = "_sync/truncations"


def apply_truncations(
    snapshot: Snapshot,
    changes_df: DataFrame,
    truncations_df: DataFrame,
    options: SyncOptions,
) -> tuple[DataFrame, TableEdit]:
    """Return ``changes_df`` with the implied deletes, and an edit recording the new truncations.

    Commit this edit together with the edits that merge the changes.
    """
    table = snapshot.table(TRUNCATIONS_TABLE, ["mirror_db", "tb"])
    edit = table.write(truncations_df.withColumn("mirror_db", target_database(options)))
    latest_df = (
        table.after(edit)
        .read()
        .groupBy(*SHARD_KEY)
        .agg(F.max("truncation").alias("truncation"))
    )
    truncated_df = (
        table.after(edit).read(edit.added).select("mirror_db", "tb", "dt").distinct()
    )
    shards_by_table = defaultdict(list)
    for db, tb, shard in truncated_df.collect() if edit.added else []:
        shards_by_table[db, tb].append(shard)
    delete_dfs = [
        _build_truncation_deletes(
            Mirror.open(snapshot, *name), shards_by_table[name], latest_df
        )
        for name in shards_by_table
        if relative_table_path(*name) in snapshot.states
    ]
    return (
        union_all([with_truncation_deletes(changes_df, latest_df), *delete_dfs]),
        edit,
    )


def _build_truncation_deletes(
    mirror: Mirror, shards: Shards, truncations_df: DataFrame
) -> DataFrame:
    live_df = mirror.live_entries(shards).withColumn(
        "db", F.concat_ws("_", "db", "db_shard")
    )
    return with_truncation_deletes(live_df, truncations_df).filter(is_delete())
