"""Streaming monitors for the topic. None uses a watermark, so late messages are never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.frames import join_null_safe, run_concurrently
from lakemirror.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    arrival_ms,
    floor_to_multiple,
    utc_date,
)
from lakemirror.lake.journals import ARRIVAL_DATE, append_once, read_overlapping_rows
from lakemirror.lake.manifest import TableEdit
from lakemirror.lake.store import Snapshot
from lakemirror.operators.envelopes import (
    LOGICAL_TABLE,
    MESSAGE_POSITION,
    data_messages,
    parse_envelopes,
    ensure_min_partitions,
)
from lakemirror.scratch import staged
from lakemirror.settings import DEFAULT_TRIGGER_SECONDS, TableSettings
from lakemirror.streaming.sink import StreamView


@dataclass(frozen=True)
class IntakeMetrics(StreamView):
    """Counts rows, messages, changes and tables per arrival-time window.

    A message can be redelivered in any later batch, so counted offsets are tracked in a ledger
    table rather than in streaming state, as one bitmap per block of 64 offsets. Each batch adds its
    previously unseen messages to the stored metrics for their windows.
    """

    tables: TableSettings = field(default_factory=TableSettings)
    window_seconds: int = DEFAULT_TRIGGER_SECONDS

    LEDGER = "_monitors/intake_offsets"
    TABLE = "_monitors/intake"
    WINDOW = (ARRIVAL_DATE, "window_ms")
    BLOCK = (*WINDOW, "msg_partition", "offset_block")
    TOTALS = ("rows_read", "messages", "data_messages", "changes")

    def update(self, snapshot: Snapshot, batch_df: DataFrame) -> list[TableEdit]:
        ledger_table = snapshot.table(self.LEDGER, [ARRIVAL_DATE])
        metrics_table = snapshot.table(self.TABLE, [ARRIVAL_DATE])
        with staged(self._messages(batch_df)) as messages_df:
            bitmaps_df = messages_df.groupBy(*self.BLOCK).agg(
                F.bit_or("bit").alias("counted")
            )
            metrics_df = self._figures(
                messages_df,
                read_overlapping_rows(ledger_table, bitmaps_df, "window_ms"),
            )
            write_tasks = [
                lambda: ledger_table.write(
                    bitmaps_df, arranged=True, sort_by=["window_ms"]
                ),
                lambda: metrics_table.upsert(metrics_df, self.WINDOW, self._added_up),
            ]
            return run_concurrently(snapshot.spark, write_tasks)

    def read(self, snapshot: Snapshot) -> DataFrame:
        window_start = F.timestamp_millis("window_ms").alias("window_start")
        tables_touched = F.size("tables").cast("long").alias("tables_touched")
        return (
            snapshot.table(self.TABLE)
            .read()
            .select(window_start, *self.TOTALS, tables_touched)
        )

    def _messages(self, batch_df: DataFrame) -> DataFrame:
        """Return each distinct message with its ledger bitmask (``bit``) and row ``count``."""
        window_ms = floor_to_multiple(arrival_ms(), self.window_seconds * SECOND_MS)
        messages_df = (
            parse_envelopes(ensure_min_partitions(batch_df), images=True)
            .withColumn("keyed", F.filter("images", self.tables.has_key))
            .withColumns({"window_ms": window_ms, ARRIVAL_DATE: utc_date(window_ms)})
            .withColumn("offset_block", F.shiftright("msg_offset", 6))
            .selectExpr(
                *self.BLOCK,
                "shiftleft(1L, int(msg_offset & 63)) AS bit",
                *LOGICAL_TABLE,
                "is_data",
                "IF(is_data, size(keyed), 0) AS changes",
            )
        )
        return messages_df.groupBy(*messages_df.columns).count()

    def _figures(self, messages_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
        """Compute the batch's metric increments for each window."""
        bitmaps_df = ledger_df.groupBy(*self.BLOCK).agg(
            F.bit_or("counted").alias("counted")
        )
        joined_df = join_null_safe(messages_df, bitmaps_df, self.BLOCK, "left")
        is_new = F.expr("(coalesce(counted, 0) & bit) = 0")
        return joined_df.groupBy(*self.WINDOW).agg(
            F.sum("count").alias("rows_read"),
            F.count_if(is_new).alias("messages"),
            F.count_if(is_new & F.col("is_data")).alias("data_messages"),
            F.sum(F.when(is_new, F.col("changes")).otherwise(0)).alias("changes"),
            F.collect_set(F.when(F.col("changes") > 0, F.struct(*LOGICAL_TABLE))).alias(
                "tables"
            ),
        )

    def _added_up(self, metrics_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        distinct_tables = F.array_distinct(F.flatten(F.collect_list("tables"))).alias(
            "tables"
        )
        totals = (F.sum(name).alias(name) for name in self.TOTALS)
        return metrics_df.groupBy(*key_cols).agg(*totals, distinct_tables)


@dataclass(frozen=True)
class ResendDeduplicator(StreamView):
    """Deduplicates envelopes, regardless of how often or how late they are resent.

    The deduplication key is the SHA-256 of the payload. Duplicates have the same event time, so a
    batch is only compared with stored rows in its own event-time range. Downstream jobs stream from
    the append-only ``ENVELOPES`` table.
    """

    ENVELOPES = "_monitors/unique_envelopes"
    TABLE = "_monitors/envelope_sightings"
    HEADER = ("db", "source_table", "op", "ts")

    def update(self, snapshot: Snapshot, batch_df: DataFrame) -> list[TableEdit]:
        messages_df = data_messages(ensure_min_partitions(batch_df)).select(
            F.unhex(F.sha2("payload", 256)).alias("digest"),
            utc_date(F.col("ts")).alias("event_date"),
            *self.HEADER,
            *MESSAGE_POSITION,
            "msg_time",
            "payload",
        )
        envelopes_table = snapshot.table(self.ENVELOPES, ["event_date"])
        occurrences_table = snapshot.table(self.TABLE, ["event_date"])
        with staged(messages_df) as messages_df:
            deduped_df = messages_df.dropDuplicates(["digest"])
            occurrences_df = messages_df.drop("payload").distinct()
            append_new_rows = partial(
                append_once, clock="ts", arranged=True, drawn_from=messages_df
            )
            write_tasks = [
                lambda: append_new_rows(envelopes_table, deduped_df, ["digest"]),
                lambda: append_new_rows(
                    occurrences_table, occurrences_df, MESSAGE_POSITION
                ),
            ]
            return run_concurrently(snapshot.spark, write_tasks)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return each envelope's header, first-seen partition and offset, and ``copies`` count."""
        earliest = F.min(F.struct("msg_time", "msg_offset", "msg_partition")).alias(
            "earliest"
        )
        return (
            snapshot.table(self.TABLE)
            .read()
            .groupBy("digest", *self.HEADER)
            .agg(earliest, F.count(F.lit(1)).alias("copies"))
            .select(
                "earliest.msg_partition", "earliest.msg_offset", *self.HEADER, "copies"
            )
        )


@dataclass(frozen=True)
class SilenceMonitor(StreamView):
    """Detects gaps longer than ``silence_minutes`` in which a table produced no messages.

    Such a gap cannot fit inside a window of that length, so storing the first and last arrival time
    per table and window is enough, regardless of message volume. The streaming query is stateless.
    """

    silence_minutes: int = 30

    TABLE = "_monitors/table_activity"

    def update(self, snapshot: Snapshot, batch_df: DataFrame) -> list[TableEdit]:
        def merge_time_ranges(
            ranges_df: DataFrame, key_cols: Sequence[str]
        ) -> DataFrame:
            bounds = F.min("first_us").alias("first_us"), F.max("last_us").alias(
                "last_us"
            )
            return ranges_df.groupBy(*key_cols).agg(*bounds)

        # Non-data messages belong to no table, but they still advance the latest arrival time.
        arrivals_df = parse_envelopes(ensure_min_partitions(batch_df)).select(
            *(F.expr(f"IF(is_data, {name}, NULL) AS {name}") for name in LOGICAL_TABLE),
            floor_to_multiple(arrival_ms(), self.silence_minutes * MINUTE_MS).alias(
                "window_ms"
            ),
            *(
                F.unix_micros("msg_time").alias(bound)
                for bound in ("first_us", "last_us")
            ),
        )
        key_cols = [*LOGICAL_TABLE, "window_ms"]
        return [
            snapshot.table(self.TABLE).upsert(
                merge_time_ranges(arrivals_df, key_cols), key_cols, merge_time_ranges
            )
        ]

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return one row per gap. ``silent_until`` is null while the gap is ongoing."""
        activity_df = snapshot.table(self.TABLE).read()
        latest_arrival_us = activity_df.agg(F.max("last_us")).scalar()
        next_arrival_us = F.lead("first_us").over(
            Window.partitionBy(*LOGICAL_TABLE).orderBy("window_ms")
        )
        gap_us = F.coalesce("resumed_us", latest_arrival_us) - F.col("last_us")
        return (
            activity_df.filter("db IS NOT NULL")
            .withColumn("resumed_us", next_arrival_us)
            .filter(gap_us > self.silence_minutes * MINUTE_MS * 1000)
            .selectExpr(
                *LOGICAL_TABLE,
                "timestamp_micros(last_us) AS silent_from",
                "timestamp_micros(resumed_us) AS silent_until",
            )
        )
