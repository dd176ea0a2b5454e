"""Builders for synthetic CDC envelopes and topics."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakemirror import FileTopic, TableSettings
from lakemirror.functions.times import epoch_ms
from lakemirror.operators.changes import read_changes

START_MS = epoch_ms("2024-03-28")

MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int64(),
        "msg_time": pa.timestamp("us", "UTC"),
        "msg_key": pa.string(),
        "payload": pa.binary(),
    }
)

Payload = dict | bytes | None


def make_envelope(
    op: str, ts: int, *images: dict, table="item", db="shop", types=None, **fields
) -> dict:
    """Build a DML envelope. ``types`` maps non-string columns to (MySQL type, JDBC type code)."""
    column_types = {name: ("varchar(32)", 12) for image in images for name in image} | (
        types or {}
    )
    return {
        "type": op,
        "database": db,
        "table": table,
        "ts": ts,
        "data": list(images),
        "mysqlType": {
            name: mysql_type for name, (mysql_type, _) in column_types.items()
        },
        "sqlType": {name: jdbc_type for name, (_, jdbc_type) in column_types.items()},
        **fields,
    }


def insert(ts: int, key, value=None, **fields) -> dict:
    return make_envelope("INSERT", ts, {"id": key, "v": value}, **fields)


def update(ts: int, key, value=None, **fields) -> dict:
    return make_envelope("UPDATE", ts, {"id": key, "v": value}, **fields)


def delete(ts: int, key, value=None, **fields) -> dict:
    return make_envelope("DELETE", ts, {"id": key, "v": value}, **fields)


def truncate(ts: int, table="item", db="shop") -> dict:
    return {"type": "TRUNCATE", "database": db, "table": table, "ts": ts, "isDdl": True}


def make_record(
    payload: Payload, offset: int, partition=0, arrived_ms=START_MS, jitter_us=0
) -> tuple:
    if isinstance(payload, dict):
        payload = json.dumps(payload, ensure_ascii=False).encode()
    return offset, partition, arrived_ms * 1000 + jitter_us, None, payload


def make_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_messages_df(spark: SparkSession, *payloads: Payload) -> DataFrame:
    records = [make_record(payload, offset) for offset, payload in enumerate(payloads)]
    return spark.createDataFrame(make_arrow_table(records, MESSAGE_ARROW_SCHEMA))


def make_changes_df(spark: SparkSession, *payloads: Payload) -> DataFrame:
    return read_changes(make_messages_df(spark, *payloads).coalesce(2), TableSettings())


class FakeTopic:
    """A file-backed topic where each ``send`` or ``deliver`` call produces one micro-batch."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.topic = FileTopic(str(folder), {"maxFilesPerTrigger": "1"})
        self._offset = 0
        self._deliveries = 0
        self._opened = time.time()

    def send(
        self, *payloads: Payload, partition: int = 0, arrived_ms: int = START_MS
    ) -> None:
        with_offsets = enumerate(payloads, self._offset)
        self.deliver(
            [
                make_record(payload, offset, partition, arrived_ms)
                for offset, payload in with_offsets
            ]
        )
        self._offset += len(payloads)

    def deliver(self, records: Iterable[Sequence]) -> None:
        self._deliveries += 1
        file = self.folder / f"{self._deliveries:04d}.parquet"
        pq.write_table(make_arrow_table(records, MESSAGE_ARROW_SCHEMA), file)
        # Spark's file source processes files in modification time order.
        os.utime(file, (self._opened, self._opened + self._deliveries))
