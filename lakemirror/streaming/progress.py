"""A micro-batch progress log, committed atomically with each batch's output."""

from __future__ import annotations

import json
import logging
import math
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import conform_to_schema, create_local_df
from lakemirror.functions.times import SECOND_MS
from lakemirror.lake.manifest import TableEdit, total_file_bytes
from lakemirror.lake.store import Snapshot
from lakemirror.scratch import staged
from lakemirror.streaming.sink import BatchJob

log = logging.getLogger(__name__)

PROGRESS_LOG_TABLE = "_sync/progress"
PROGRESS_SCHEMA = (
    "batch_id bigint, started_at timestamp, first_offsets string, last_offsets string,"
    " rows_read bigint, files_written bigint, bytes_written bigint, duration_ms bigint,"
    " rows_per_second double, is_slow boolean"
)


def with_progress_log(job: BatchJob, trigger_seconds: float) -> BatchJob:
    """Wrap ``job`` so that it also appends one row per batch to ``PROGRESS_LOG_TABLE``.

    Offsets are stored as JSON objects keyed by topic partition. ``is_slow`` flags batches that took
    longer than the trigger interval; consecutive slow batches mean the stream is falling behind.
    """

    def run_and_log(
        snapshot: Snapshot, batch_df: DataFrame, batch_id: int
    ) -> list[TableEdit]:
        started_at = datetime.now(timezone.utc)
        timer_start = time.monotonic()
        # Stage the batch so the topic is read only once for both the metrics and the job.
        with staged(batch_df) as batch_df:
            partition_stats = sorted(
                batch_df.groupBy("msg_partition")
                .agg(F.min("msg_offset"), F.max("msg_offset"), F.count(F.lit(1)))
                .collect()
            )
            edits = job(snapshot, batch_df, batch_id)
        duration_ms = math.ceil((time.monotonic() - timer_start) * SECOND_MS)
        rows_read = sum(row_count for *_, row_count in partition_stats)
        added_files = [file for edit in edits for file in edit.added]
        is_slow = duration_ms > trigger_seconds * SECOND_MS
        level = logging.WARNING if is_slow else logging.INFO
        log.log(level, "batch %d: %d rows in %d ms", batch_id, rows_read, duration_ms)
        progress_row = (
            batch_id,
            started_at,
            json.dumps(
                {
                    partition: min_offset
                    for partition, min_offset, _, _ in partition_stats
                }
            ),
            json.dumps(
                {
                    partition: max_offset
                    for partition, _, max_offset, _ in partition_stats
                }
            ),
            rows_read,
            len(added_files),
            total_file_bytes(added_files),
            duration_ms,
            rows_read * SECOND_MS / duration_ms,
            is_slow,
        )
        progress_df = create_local_df(snapshot.spark, [progress_row], PROGRESS_SCHEMA)
        return [
            *edits,
            snapshot.table(PROGRESS_LOG_TABLE).write(progress_df, arranged=True),
        ]

    return run_and_log


def read_progress_log(snapshot: Snapshot) -> DataFrame:
    return conform_to_schema(snapshot.table(PROGRESS_LOG_TABLE).read(), PROGRESS_SCHEMA)
