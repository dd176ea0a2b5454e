"""Map physical database and table names to logical names and shard ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix of the shadow table that is written while a table is being rebuilt.
SHADOW_SUFFIX = "_new"

_SHARD_PATTERN = "_([0-9]+)"
_SHARD_OR_SHADOW_PATTERN = f"{_SHARD_PATTERN}(?:{SHADOW_SUFFIX})?"


def logical_table(source_table: Column | str) -> Column:
    """Strip shard and shadow suffixes from a table name.

    For example, ``orders_07``, ``orders_new`` and ``orders_07_new`` all map to ``orders``.
    """
    return F.regexp_replace(
        source_table, rf"(?:{_SHARD_OR_SHADOW_PATTERN}|{SHADOW_SUFFIX})\z", ""
    )


def table_shard(source_table: Column | str) -> Column:
    """Extract the table's shard id as a string, preserving leading zeros; null if unsharded."""
    return F.get(
        F.regexp_extract_all(source_table, F.lit(rf"{_SHARD_OR_SHADOW_PATTERN}\z")), 0
    )


def logical_database(db: Column | str) -> Column:
    """Strip the shard suffix from a database name, so ``pay_0`` and ``pay_1`` map to ``pay``."""
    return F.regexp_replace(db, rf"{_SHARD_PATTERN}\z", "")


def database_shard(db: Column | str) -> Column:
    """Extract the database's shard id as a string; null if unsharded."""
    return F.get(F.regexp_extract_all(db, F.lit(rf"{_SHARD_PATTERN}\z")), 0)


def qualified_name() -> Column:
    """Return ``db.tb``, the qualified name that identifies a logical table in settings."""
    return F.expr("concat(db, '.', tb)")


def is_table(db: str, tb: str) -> Column:
    return (F.col("db") == db) & (F.col("tb") == tb)


def key_range(shard: Column, numeric_key: Column, range_size: int) -> Column:
    """Build the partition value ``<shard>-<key / range_size>``; null if either column is null."""
    range_index = F.call_function("div", numeric_key, F.lit(range_size))
    return F.concat(shard, F.lit("-"), range_index.cast("string"))
