"""CDC sync: replicate a topic into one mirror table per logical source table."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemirror.frames import run_concurrently
from lakemirror.functions.routing import is_table
from lakemirror.lake.apply import merge_changes
from lakemirror.lake.compaction import tidy_lake
from lakemirror.lake.entries import DB_SHARD
from lakemirror.lake.journals import (
    CHANGE_LOG_TABLE,
    log_changes,
    quarantine_keyless,
    quarantine_messages,
)
from lakemirror.lake.manifest import TableEdit
from lakemirror.lake.mirror import Mirror, split_base_and_helper_files
from lakemirror.lake.rewrites import merge_helper, move_to_key_ranges
from lakemirror.lake.store import Lake, Snapshot
from lakemirror.lake.truncations import apply_truncations
from lakemirror.operators.changes import (
    extract_changes,
    extract_changes_with_before_images,
)
from lakemirror.operators.envelopes import (
    is_rejected,
    parse_envelopes,
    ensure_min_partitions,
)
from lakemirror.operators.implied import get_latest_truncations, with_key_change_deletes
from lakemirror.scratch import staged
from lakemirror.settings import DEFAULT_TRIGGER_SECONDS, SyncOptions, TableSettings
from lakemirror.sources.topic import (
    EARLIEST,
    LATEST,
    Position,
    Topic,
    filter_by_arrival_time,
)
from lakemirror.streaming.progress import with_progress_log
from lakemirror.streaming.sink import CHECKPOINTS_DIR, StreamView, write_stream

# Envelope columns dropped before staging a batch. Raw payloads are kept only for quarantined messages.
_UNUSED_COLUMNS = ("msg_key", "commit_ts", "is_ddl", "statement")


def apply_messages(
    snapshot: Snapshot, messages: DataFrame, options: SyncOptions
) -> list[TableEdit]:
    """Process a batch of raw messages and return the resulting table edits.

    Each payload is parsed once. Parsed messages are many times larger than their stored size, so
    they are staged in shared storage rather than cached on the executors.
    """
    with staged(_parse_selected_envelopes(messages, options)) as envelopes:
        flags_df = envelopes.agg(F.bool_or(is_rejected()), F.bool_or("lacks_key"))
        has_rejects, has_keyless = flags_df.collect()[0]
        jobs = [lambda: _update_mirrors(snapshot, envelopes, options)]
        if has_rejects:
            jobs.append(lambda: [quarantine_messages(snapshot, envelopes)])
        if has_keyless:
            keyless_df = envelopes.filter("lacks_key")
            jobs.append(
                lambda: [quarantine_keyless(snapshot, keyless_df, options.tables)]
            )
        if options.keep_change_log:
            jobs.append(lambda: [log_changes(snapshot, envelopes, options.tables)])
        return [
            edit for edits in run_concurrently(snapshot.spark, jobs) for edit in edits
        ]


def _parse_selected_envelopes(messages: DataFrame, options: SyncOptions) -> DataFrame:
    envelopes = parse_envelopes(
        ensure_min_partitions(messages),
        images=True,
        old_images=options.apply_key_changes,
        dictionaries=True,
    )
    if options.only_tables is not None:
        is_selected = reduce(
            or_, [is_table(*name) for name in options.only_tables], is_rejected()
        )
        envelopes = envelopes.filter(is_selected)
    lacks_key = F.expr("is_data AND keyed_images < size(images)")
    return (
        envelopes.withColumn(
            "keyed_images", F.size(F.filter("images", options.tables.has_key))
        )
        .withColumns(
            {"lacks_key": lacks_key, "payload": F.when(is_rejected(), F.col("payload"))}
        )
        .drop(*_UNUSED_COLUMNS, *([] if options.apply_key_changes else ["old_images"]))
    )


def _update_mirrors(
    snapshot: Snapshot, envelopes: DataFrame, options: SyncOptions
) -> list[TableEdit]:
    if options.apply_key_changes:
        changes = with_key_change_deletes(
            extract_changes_with_before_images(envelopes, options.tables)
        )
    else:
        changes = extract_changes(envelopes, options.tables)
    edits = []
    if options.apply_truncates:
        changes, truncation_edit = apply_truncations(
            snapshot, changes, get_latest_truncations(envelopes), options
        )
        edits.append(truncation_edit)
    # A message with no changes may not reach any mirror in its batch, so always ignore its declared types.
    type_declarations = envelopes.filter("is_data AND keyed_images > 0")
    return edits + merge_changes(snapshot, changes, options, type_declarations)


def follow_settings(snapshot: Snapshot, options: SyncOptions) -> list[TableEdit]:
    """Migrate existing mirrors to match the current settings. Readers see the same rows throughout.

    A mirror with key-range partitioning newly enabled is repartitioned. A mirror switched to
    delete-then-insert updates has its helper files merged into its base files.
    """
    table_settings, jobs = options.tables, []
    for mirror in Mirror.all_in(snapshot):
        spec = mirror.spec
        table_name = f"{mirror.spec.db}.{mirror.spec.tb}"
        is_synced = (
            options.only_tables is None or (spec.db, spec.tb) in options.only_tables
        )
        # Settings refer to individual database shards, not to the mirror that consolidates them.
        if not is_synced or DB_SHARD in mirror.key:
            continue
        use_key_ranges = (
            options.key_range_size and table_name in table_settings.key_range_tables
        )
        if use_key_ranges and not (spec.key_range_size or spec.date_column):
            jobs.append(partial(move_to_key_ranges, mirror, options.key_range_size))
        elif (
            table_name not in table_settings.merge_tables
            and split_base_and_helper_files(mirror.table.files())[1]
        ):
            jobs.append(partial(merge_helper, mirror))
    return run_concurrently(snapshot.spark, jobs)


@dataclass(frozen=True)
class Sync:
    """A job that replicates a topic into a lake. The checkpoint is stored in the lake by default."""

    topic: Topic
    lake: Lake
    options: SyncOptions = field(default_factory=SyncOptions)
    checkpoint: str | None = None

    def start(
        self,
        position: Position = LATEST,
        trigger_seconds: float | None = DEFAULT_TRIGGER_SECONDS,
        log_progress: bool = False,
    ) -> StreamingQuery:
        """Start the streaming query. ``position`` is ignored once a checkpoint exists."""

        def process_batch(
            snapshot: Snapshot, messages: DataFrame, batch_id: int
        ) -> list[TableEdit]:
            compaction_interval = self.options.tidy_every_batches
            if compaction_interval and batch_id % compaction_interval == 0:
                snapshot = self.lake.write(tidy_lake)
            return apply_messages(snapshot, messages, self.options)

        if log_progress:
            process_batch = with_progress_log(
                process_batch, trigger_seconds or DEFAULT_TRIGGER_SECONDS
            )
        self.follow_settings()
        checkpoint = self.checkpoint or f"{self.lake.root}/{CHECKPOINTS_DIR}/sync"
        messages = self.topic.stream(self.lake.spark, position, checkpoint)
        return write_stream(
            messages, self.lake, process_batch, checkpoint, trigger_seconds
        )

    def follow_settings(self) -> Snapshot:
        """Migrate tables whose settings have changed. Runs before every stream start."""
        return self.lake.write(lambda snapshot: follow_settings(snapshot, self.options))

    def catch_up(
        self, position: Position = LATEST, log_progress: bool = False
    ) -> Snapshot:
        """Process all available messages, then stop the stream."""
        self.start(position, None, log_progress).awaitTermination()
        return self.lake.snapshot()

    def backfill(
        self,
        start: Position = EARLIEST,
        end: Position = LATEST,
        arrived_from_ms: int | None = None,
        arrived_until_ms: int | None = None,
    ) -> Snapshot:
        """Apply a bounded range of the topic as a single batch, without updating the checkpoint.

        The range may overlap or predate the data in the lake; conflicts are resolved by event order.
        """
        messages = self.topic.read(self.lake.spark, start, end)
        messages = filter_by_arrival_time(messages, arrived_from_ms, arrived_until_ms)
        return self.lake.write(
            lambda snapshot: apply_messages(snapshot, messages, self.options)
        )


@dataclass(frozen=True)
class ChangeLog(StreamView):
    """A standalone change log that records each change once, without maintaining mirrors."""

    tables: TableSettings = field(default_factory=TableSettings)

    TABLE = CHANGE_LOG_TABLE

    def update(self, snapshot: Snapshot, batch: DataFrame) -> list[TableEdit]:
        return [
            log_changes(
                snapshot,
                parse_envelopes(ensure_min_partitions(batch), images=True),
                self.tables,
            )
        ]

    def read(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.table(self.TABLE).read()
