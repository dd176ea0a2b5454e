"""Encode database names, table names and partition values as folder names.

These values come from messages and may contain any characters. Safe names are used unchanged. All
others, such as ``..``, ``a/b``, empty or non-ASCII strings, are hex-encoded with a ``~`` prefix, so
they cannot cause path traversal, be skipped by Spark as hidden paths or fail to round-trip. Values
too long for a folder name are hashed and prefixed with ``~~``; the writer must then store the
original value as data.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

_SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_.-]*"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Stays within the usual 255-byte limit even when hex-encoded and prefixed with a column name.
_MAX_NAME_BYTES = 100


@dataclass(frozen=True)
class HashedValue:
    """Placeholder for a value that cannot be decoded because its folder name is a hash."""

    folder_name: str


def folder_name(value: str | HashedValue | None) -> str:
    if value is None:
        return _NULL_PARTITION
    if isinstance(value, HashedValue):
        return value.folder_name
    if len(value.encode()) > _MAX_NAME_BYTES:
        return "~~" + hashlib.sha256(value.encode()).hexdigest()
    return (
        value
        if re.fullmatch(_SAFE_NAME_PATTERN, value)
        else "~" + value.encode().hex().upper()
    )


def decode_folder_name(name: str) -> str | HashedValue | None:
    if name == _NULL_PARTITION:
        return None
    if name.startswith("~~"):
        return HashedValue(name)
    return bytes.fromhex(name[1:]).decode() if name.startswith("~") else name


def encode_folder_name_sql(column: str) -> str:
    value = f"string({column})"
    encoded = (
        rf"IF({value} RLIKE r'^{_SAFE_NAME_PATTERN}\z', {value}, '~' || hex({value}))"
    )
    return f"coalesce('~~' || sha2({overlong_value_sql(column)}, 256), {encoded})"


def overlong_value_sql(column: str) -> str:
    """Build SQL returning the column as a string if it is too long for a folder name, else null."""
    return f"IF(octet_length(string({column})) > {_MAX_NAME_BYTES}, string({column}), NULL)"


def decode_folder_name_sql(column: str) -> str:
    return (
        f"IF(startswith({column}, '~'), string(unhex(substr({column}, 2))), {column})"
    )


def relative_table_path(db: str | HashedValue, tb: str | HashedValue) -> str:
    """Return a logical table's path relative to the lake root."""
    return f"{folder_name(db)}/{folder_name(tb)}"
