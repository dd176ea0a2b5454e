"""Append-only tables written by the sync: the change log and the two quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakemirror.functions.times import arrival_ms, utc_date
from lakemirror.lake.manifest import APPEND, TableEdit
from lakemirror.lake.store import Snapshot
from lakemirror.lake.table import Table
from lakemirror.operators.changes import (
    CHANGE_POSITION,
    extract_changes,
    deduplicate_changes,
    keyless_images,
)
from lakemirror.operators.envelopes import (
    LOGICAL_TABLE,
    MESSAGE_POSITION,
    rejected_messages,
)
from lakemirror.scratch import staged
from lakemirror.settings import TableSettings

# These cannot collide with a source database: plain folder names never start with an underscore.
CHANGE_LOG_TABLE = "_sync/change_log"
REJECTED_MESSAGES_TABLE = "_sync/rejected_messages"
KEYLESS_IMAGES_TABLE = "_sync/keyless_images"

ARRIVAL_MS = "arrival_ms"
ARRIVAL_DATE = "arrival_date"


def with_arrival_columns(rows: DataFrame) -> DataFrame:
    """Replace ``msg_time`` with a partition date and epoch millis for Parquet data skipping."""
    arrival_columns = {ARRIVAL_MS: arrival_ms(), ARRIVAL_DATE: utc_date(arrival_ms())}
    return rows.withColumns(arrival_columns).drop("msg_time")


def read_overlapping_rows(table: Table, rows: DataFrame, clock: str) -> DataFrame:
    """Read the stored rows within the partitions and ``clock`` column ranges of ``rows``."""
    table = table.widened(rows.schema)
    if not table.files():
        return table.read()
    bounds = table.reach_of(rows, clock)
    return table.read(table.files(bounds.partitions)).filter(bounds.covers())


def append_once(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    clock: str,
    arranged: bool = False,
    drawn_from: DataFrame | None = None,
) -> TableEdit:
    """Append the rows whose ``key`` is not yet in the table. ``rows`` must be unique by ``key``.

    Rows with the same key must have the same partition and ``clock`` value, which limits the scan
    for existing keys. Computing the scan bounds takes an extra pass, so ``rows`` is staged first,
    unless ``drawn_from`` supplies the already staged data it was derived from.
    """

    def append_new_rows(rows: DataFrame, bounds_df: DataFrame) -> TableEdit:
        new_rows = rows.join(
            read_overlapping_rows(table, bounds_df, clock), list(key), "left_anti"
        )
        return table.write(new_rows, APPEND, replacing=[], arranged=arranged)

    if not table.files():
        return table.write(rows, APPEND, replacing=[], arranged=arranged)
    if drawn_from is not None:
        return append_new_rows(rows, drawn_from)
    with staged(rows) as staged_rows:
        return append_new_rows(staged_rows, staged_rows)


def log_changes(
    snapshot: Snapshot, envelopes: DataFrame, table_settings: TableSettings
) -> TableEdit:
    """Append deduplicated changes to the change log, partitioned by table and arrival date."""
    changes = with_arrival_columns(
        deduplicate_changes(extract_changes(envelopes, table_settings, "msg_time"))
    )
    change_log = snapshot.table(CHANGE_LOG_TABLE, [*LOGICAL_TABLE, ARRIVAL_DATE])
    return append_once(change_log, changes, CHANGE_POSITION, ARRIVAL_MS)


def quarantine_messages(snapshot: Snapshot, envelopes: DataFrame) -> TableEdit:
    """Quarantine rejected messages with their raw bytes, position and rejection reason."""
    table = snapshot.table(REJECTED_MESSAGES_TABLE, [ARRIVAL_DATE])
    return append_once(
        table,
        with_arrival_columns(rejected_messages(envelopes)),
        MESSAGE_POSITION,
        ARRIVAL_MS,
    )


def quarantine_keyless(
    snapshot: Snapshot, envelopes: DataFrame, table_settings: TableSettings
) -> TableEdit:
    """Quarantine row images that have no key, with the metadata needed to replay them later."""
    table = snapshot.table(KEYLESS_IMAGES_TABLE, [ARRIVAL_DATE])
    images = with_arrival_columns(keyless_images(envelopes, table_settings))
    return append_once(table, images, CHANGE_POSITION, ARRIVAL_MS)
