"""Kafka and file sources for the CDC topic. All sources return ``MESSAGE_SCHEMA`` rows."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.functions.times import arrival_ms
from lakemirror.storage import Folder

MESSAGE_SCHEMA = "msg_offset bigint, msg_partition bigint, msg_time timestamp, msg_key string, payload binary"

EARLIEST, LATEST = "earliest", "latest"

# EARLIEST, LATEST, an offset per partition, or a timestamp in epoch milliseconds, which resolves to
# the topic's end offsets at that time. Start positions are inclusive; end positions are exclusive.
Position = str | Mapping[int, int] | int

# Default per-core limits on micro-batch size when processing a backlog. Options can override them.
BATCH_MESSAGES_PER_CORE = 500_000
BATCH_BYTES_PER_CORE = 64 << 20

_STARTING_OFFSETS_FILE = "starting_offsets.json"


class Topic(Protocol):
    def stream(
        self, spark: SparkSession, start: Position, checkpoint: str
    ) -> DataFrame:
        """Stream messages from ``start``, or resume from ``checkpoint`` if it exists."""

    def read(
        self, spark: SparkSession, start: Position = EARLIEST, end: Position = LATEST
    ) -> DataFrame:
        """Read a bounded range of messages."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic read with Spark's Kafka connector, which must be on the classpath.

    ``options`` are passed to the connector.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, start: Position, checkpoint: str
    ) -> DataFrame:
        max_offsets = BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        options = {
            "maxOffsetsPerTrigger": max_offsets,
            **_get_split_options(spark),
            **self.source_options(start),
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(
        self, spark: SparkSession, start: Position = EARLIEST, end: Position = LATEST
    ) -> DataFrame:
        options = {**_get_split_options(spark), **self.source_options(start, end)}
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def source_options(
        self, start: Position, end: Position | None = None
    ) -> dict[str, str]:
        options = {
            **self.options,
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        for prefix, position in (("starting", start), ("ending", end)):
            if isinstance(position, int):
                options[f"{prefix}Timestamp"] = str(position)
                options.setdefault("startingOffsetsByTimestampStrategy", LATEST)
            elif isinstance(position, Mapping):
                options[f"{prefix}Offsets"] = json.dumps({self.name: dict(position)})
            elif position is not None:
                options[f"{prefix}Offsets"] = position
        return options


def _get_split_options(spark: SparkSession) -> dict[str, int]:
    """Return options that split a hot Kafka partition or a large offset range across tasks."""
    min_partitions = 2 * spark.sparkContext.defaultParallelism
    return {
        "minPartitions": min_partitions,
        "maxRecordsPerPartition": BATCH_MESSAGES_PER_CORE,
    }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        "`offset` AS msg_offset",
        "bigint(`partition`) AS msg_partition",
        "`timestamp` AS msg_time",
        "string(`key`) AS msg_key",
        "`value` AS payload",
    )


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet, either a single file or a directory that receives new files.

    ``options`` are passed to the file source. Set ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``
    to limit the micro-batch size.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, start: Position, checkpoint: str
    ) -> DataFrame:
        # Persist the starting offsets on the first run, or "latest" would advance on each restart.
        checkpoint_dir = Folder(spark, checkpoint)
        if not checkpoint_dir.exists(_STARTING_OFFSETS_FILE):
            checkpoint_dir.publish_text(
                _STARTING_OFFSETS_FILE, json.dumps(dict(self.offsets_at(spark, start)))
            )
        offsets = {
            int(p): offset
            for p, offset in json.loads(
                checkpoint_dir.read_text(_STARTING_OFFSETS_FILE)
            ).items()
        }
        reader = spark.readStream
        if "maxfilespertrigger" not in map(str.lower, self.options):
            max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return self.load(reader).filter(~_is_before_offsets(offsets))

    def read(
        self, spark: SparkSession, start: Position = EARLIEST, end: Position = LATEST
    ) -> DataFrame:
        messages_df = self.load(spark.read).filter(
            ~_is_before_offsets(self.offsets_at(spark, start))
        )
        return (
            messages_df
            if end == LATEST
            else messages_df.filter(_is_before_offsets(self.offsets_at(spark, end)))
        )

    def load(self, reader) -> DataFrame:
        """Load all messages with the given batch or streaming reader."""
        # The streaming file source only accepts a single file if its path is a glob pattern.
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        glob_pattern = f"{parent}{separator}{{{name}}}"
        return (
            reader.schema(MESSAGE_SCHEMA).options(**self.options).parquet(glob_pattern)
        )

    def offsets_at(self, spark: SparkSession, position: Position) -> Mapping[int, int]:
        """Resolve a position to offsets. Omitted partitions are at their earliest offset."""
        if isinstance(position, Mapping):
            return position
        if position == EARLIEST:
            return {}
        messages_df = self.load(spark.read)
        if position != LATEST:
            messages_df = messages_df.filter(arrival_ms() < position)
        return dict(
            messages_df.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect()
        )


def _is_before_offsets(offsets: Mapping[int, int]) -> Column:
    if not offsets:
        return F.lit(False)
    map_entries = ", ".join(
        f"{partition:d}L, {offset:d}L" for partition, offset in offsets.items()
    )
    return F.expr(f"(msg_offset < map({map_entries})[msg_partition]) IS TRUE")


def filter_by_arrival_time(
    messages_df: DataFrame, from_ms: int | None = None, until_ms: int | None = None
) -> DataFrame:
    """Return messages that reached the broker at or after ``from_ms`` and before ``until_ms``."""
    if from_ms is not None:
        messages_df = messages_df.filter(f"msg_time >= timestamp_millis({from_ms:d})")
    if until_ms is not None:
        messages_df = messages_df.filter(f"msg_time < timestamp_millis({until_ms:d})")
    return messages_df
