"""Stream rows from a lake table into a downstream table."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemirror.frames import union_all
from lakemirror.lake.entries import ORDER
from lakemirror.lake.manifest import APPEND, CHANGE, DELETE_ONLY, REORGANIZE, TableEdit
from lakemirror.lake.mirror import Mirror
from lakemirror.lake.store import COMMITS, Lake, Snapshot
from lakemirror.settings import DEFAULT_TRIGGER_SECONDS
from lakemirror.storage import Folder
from lakemirror.streaming.sink import write_stream

MAX_COMMITS_PER_BATCH = 1000
DELIVERY_COLUMN = "_delivery"


class TableRewrittenError(RuntimeError):
    """Raised when the source table has updates or deletes but the follower expects only appends."""


@dataclass(frozen=True)
class Follower:
    """Copies rows committed to ``table`` in ``source`` to ``target_table`` in ``target``.

    The stream reads the source's commit log, so it skips uncommitted writes and files that were
    only rewritten by compaction. Each row is tagged with its micro-batch ID in ``DELIVERY_COLUMN``.

    Attributes:
        ignore_deletes: skip commits that only delete rows.
        ignore_changes: also accept updates by emitting all rows of the rewritten files. This can
            produce duplicate or stale rows, so consumers should deduplicate by key, keeping the row
            with the highest ``ORDER``.
        after_version: skip commits up to and including this source version, such as the version of
            an earlier export.
    """

    source: Lake
    table: str
    target: Lake
    target_table: str
    checkpoint: str
    ignore_deletes: bool = False
    ignore_changes: bool = False
    after_version: int = 0

    def start(
        self, trigger_seconds: float | None = DEFAULT_TRIGGER_SECONDS
    ) -> StreamingQuery:
        commits_dir = Folder(self.source.spark, f"{self.source.root}/{COMMITS}")
        commits_dir.create()
        commits_df = (
            self.source.spark.readStream.schema("version bigint")
            .option("maxFilesPerTrigger", MAX_COMMITS_PER_BATCH)
            .json(commits_dir.path)
            .filter(F.col("version") > self.after_version)
        )
        return write_stream(
            commits_df, self.target, self._deliver, self.checkpoint, trigger_seconds
        )

    def catch_up(self) -> None:
        self.start(None).awaitTermination()

    def received(self) -> DataFrame:
        return self.target.table(self.target_table).read()

    def _deliver(
        self, target_snapshot: Snapshot, commits_df: DataFrame, batch_id: int
    ) -> list[TableEdit]:
        all_edits = (
            edit
            for (version,) in commits_df.collect()
            for edit in self.source.edits_of(version)
        )
        edits = [
            edit
            for edit in all_edits
            if edit.table == self.table and self._delivers(edit)
        ]
        if not edits:
            return []
        table = self.source.table(self.table)
        # Files keep the partitioning they were written with; the table's may have changed since.
        files_by_spec = defaultdict(list)
        for edit in edits:
            files_by_spec[edit.layout.partition_by] += edit.added
        layouts = (
            replace(table.layout, partition_by=partition_by)
            for partition_by in files_by_spec
        )
        df = union_all(
            [
                table.with_layout(layout).read(files_by_spec[layout.partition_by])
                for layout in layouts
            ]
        )
        if Mirror.describes(table):
            df = Mirror(table).as_rows(df, F.col(ORDER))
        df = df.selectExpr("*", f"{batch_id}L AS {DELIVERY_COLUMN}")
        return [target_snapshot.table(self.target_table).write(df, arranged=True)]

    def _delivers(self, edit: TableEdit) -> bool:
        if edit.operation == APPEND or (
            edit.operation == CHANGE and self.ignore_changes
        ):
            return True
        skip_deletes = self.ignore_deletes or self.ignore_changes
        if edit.operation == REORGANIZE or (
            edit.operation == DELETE_ONLY and skip_deletes
        ):
            return False
        raise TableRewrittenError(
            f"{self.table} had a {edit.operation}; follow it with ignore_deletes or ignore_changes"
        )
