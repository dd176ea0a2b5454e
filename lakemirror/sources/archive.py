"""A JSON Lines archive of the topic, for replaying messages after broker retention has expired.

Payloads are stored as base64 and timestamps as microseconds, so messages round-trip exactly, even
with line breaks or invalid bytes. Files are written with gzip; uncompressed files can also be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakemirror.functions.times import arrival_ms, utc_date
from lakemirror.sources.topic import FileTopic

ARCHIVE_SCHEMA = "msg_offset bigint, msg_partition bigint, msg_time_us bigint, msg_key string, payload binary"

# Gzip files are not splittable, so write large ranges as many files to keep reads parallel.
MESSAGES_PER_FILE = 50_000
_WRITE_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_archive(messages: DataFrame, path: str) -> None:
    """Append ``messages`` to the archive, partitioned by arrival date.

    Topics are stored roughly in arrival order, so each task writes few dates and no shuffle is
    needed. Archiving a range twice only creates duplicates, which all topic readers tolerate.
    """
    records = messages.withColumn("arrival_date", utc_date(arrival_ms())).selectExpr(
        "msg_offset",
        "msg_partition",
        "unix_micros(msg_time) AS msg_time_us",
        "msg_key",
        "payload",
        "arrival_date",
    )
    writer = records.write.options(
        maxRecordsPerFile=MESSAGES_PER_FILE, **_WRITE_OPTIONS
    )
    writer.mode("append").partitionBy("arrival_date").json(path)


class ArchiveTopic(FileTopic):
    """A topic backed by an archive directory, for use as the source of a sync or backfill."""

    def load(self, reader) -> DataFrame:
        reader = reader.schema(ARCHIVE_SCHEMA).options(**self.options)
        return reader.json(
            self.path, mode="FAILFAST", recursiveFileLookup=True
        ).selectExpr(
            "msg_offset",
            "msg_partition",
            "timestamp_micros(msg_time_us) AS msg_time",
            "msg_key",
            "payload",
        )
