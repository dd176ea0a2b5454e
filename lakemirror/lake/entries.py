"""Entries (the rows stored in a mirror) and the rules for merging entries with the same key.

Source columns are stored as strings under their own names. Each entry also has its key and the op
and event order of the change that wrote it. A delete is kept as a tombstone, an entry without
values, so that an older, late-arriving change cannot restore the row. Bulk-loaded rows have no op;
unless they carry a read timestamp, they are treated as older than every change.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import last_per, quoted
from lakemirror.operators.envelopes import DELETE, UPDATE

PK = "_pk"
OP = "_op"
ORDER = "_order"
IMAGE = "_image"
FIRST_TS, IMAGE_RANK = "_first_ts", "_image_rank"
SET_AT, RESET_AT = "_set_at", "_reset_at"
DB_SHARD = "db_shard"
TABLE_SHARD = "dt"
KEY_RANGE = "range_dt"
DAY = "part_day"

# Prefix for source columns whose names collide with another column or start with an underscore.
SOURCE_PREFIX = "src_"

IS_TOMBSTONE = f"{OP} <=> '{DELETE}'"


def keep_latest(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate entries by key, keeping the latest in event order."""
    return last_per(entries, key, F.col(ORDER))


def keep_latest_values(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate entries by key with soft deletes, which set the op but keep the latest values."""
    value_columns = [
        quoted(name)
        for name in entries.columns
        if name not in (*key, OP, ORDER, FIRST_TS)
    ]
    return (
        entries.groupBy(*reversed(key))
        .agg(
            F.max_by(OP, ORDER).alias(OP),
            F.max(ORDER).alias(ORDER),
            F.min(FIRST_TS).alias(FIRST_TS),
            F.max_by(F.struct(*value_columns), IMAGE_RANK).alias("_values"),
        )
        .select(*key, OP, ORDER, FIRST_TS, "_values.*")
    )


def with_soft_delete_state(entries: DataFrame) -> DataFrame:
    """Add the columns ``keep_latest_values`` requires. Delete images rank below all others."""
    rank_expr = (
        f"struct(NOT {IS_TOMBSTONE} AS is_live, {ORDER} AS place) AS {IMAGE_RANK}"
    )
    return entries.selectExpr("*", f"{ORDER}.ts AS {FIRST_TS}", rank_expr)


def keep_latest_cells(
    entries: DataFrame, key: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Merge each key's entries column by column to support partial updates.

    Each of the source ``columns`` keeps its most recently set value, unless a later insert or
    delete has reset the row.
    """
    set_at, reset_at = F.col(SET_AT), F.col(RESET_AT)
    cell_aggs = [
        F.max(
            F.struct(set_at[name].alias("at"), F.col(quoted(stored_name)).alias("text"))
        ).alias(stored_name)
        for name, stored_name in columns.items()
    ]
    other_columns = entries.drop(*key, *columns.values(), SET_AT, RESET_AT).columns
    latest = entries.groupBy(*reversed(key)).agg(
        F.max_by(F.struct(*other_columns), ORDER).alias("_last"),
        F.max(reset_at).alias(RESET_AT),
        *cell_aggs,
    )
    value_columns, set_at_items = [], []
    for name, stored_name in columns.items():
        cell = F.col(quoted(stored_name))
        value_columns.append(
            F.when(reset_at.isNull() | (cell.at >= reset_at), cell.text).alias(
                stored_name
            )
        )
        set_at_items += [F.lit(name), cell.at]
    return latest.select(
        *key,
        "_last.*",
        reset_at,
        F.create_map(set_at_items).alias(SET_AT),
        *value_columns,
    )


def with_partial_image_state(entries: DataFrame) -> DataFrame:
    """Add the columns ``keep_latest_cells`` requires to entries that have an ``IMAGE`` column."""
    return entries.selectExpr(
        "*",
        f"transform_values({IMAGE}, (name, text) -> {ORDER}) AS {SET_AT}",
        f"IF({OP} = '{UPDATE}', NULL, {ORDER}) AS {RESET_AT}",
    )


def resolve_stored_names(source_names: Iterable[str]) -> dict[str, str]:
    """Map each source column name to a unique stored name.

    Spark column names are case-insensitive, so ``A`` collides with ``a``.
    """
    columns: dict[str, str] = {}
    used_names = {DB_SHARD, TABLE_SHARD, KEY_RANGE, DAY, ""}
    for name in dict.fromkeys(source_names):
        stored_name = name
        while stored_name.lower() in used_names or stored_name.startswith("_"):
            stored_name = SOURCE_PREFIX + stored_name
        columns[name] = stored_name
        used_names.add(stored_name.lower())
    return columns


def is_loaded_row() -> Column:
    """Return a ``Mirror.read`` predicate for rows written by a bulk load rather than a change."""
    return F.col(OP).isNull()
