"""Track the Parquet files that make up each table.

Spark cannot atomically replace part of a Parquet directory. Jobs therefore only write new files
and describe the result as a ``TableEdit``; nothing is visible until the edit is committed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql.types import StructType

from lakemirror.lake.naming import HashedValue, decode_folder_name

# Operation types, which tell incremental readers how to interpret an edit.
APPEND = "append"
CHANGE = "change"
DELETE_ONLY = "delete"
REORGANIZE = "reorganize"

Partition = tuple[str | HashedValue | None, ...]


class WriteConflictError(RuntimeError):
    """A concurrent job changed the state an edit was based on; the edit must be recomputed."""


@dataclass(frozen=True)
class DataFile:
    """A Parquet file, identified by its table-relative path. Helper files hold unmerged changes.

    The path starts with the directory of the write that created the file. ``files_in_write`` is the
    total number of files that write produced.
    """

    path: str
    size: int
    files_in_write: int
    helper: bool = False

    @cached_property
    def partition(self) -> Partition:
        return tuple(
            decode_folder_name(segment.partition("=")[2])
            for segment in self.path.split("/")[1:-1]
        )


@dataclass(frozen=True)
class TableLayout:
    schema: StructType = field(default_factory=StructType)
    partition_by: tuple[str, ...] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class TableState:
    layout: TableLayout = field(default_factory=TableLayout)
    files: tuple[DataFile, ...] = ()

    def after(self, edit: TableEdit) -> TableState:
        removed = set(edit.removed)
        return TableState(
            edit.layout, (*(f for f in self.files if f not in removed), *edit.added)
        )


@dataclass(frozen=True)
class TableEdit:
    """The files to add to and remove from one table.

    ``basis`` is the committed state the job read. If ``read_rows`` is set, the new files are valid
    only while their partitions still contain the same rows as in that state.
    """

    table: str
    operation: str
    layout: TableLayout
    added: tuple[DataFile, ...] = ()
    removed: tuple[DataFile, ...] = ()
    basis: TableState = field(default_factory=TableState, repr=False)
    read_rows: bool = False

    def rebased(self, current: TableState) -> TableEdit:
        """Return this edit rebased onto the commits other jobs have made since ``basis``.

        A ``REORGANIZE`` edit skips partitions whose input files were replaced instead of failing.
        """
        layout = current.layout if self.layout == self.basis.layout else self.layout
        if current.layout not in (self.basis.layout, layout):
            raise WriteConflictError(f"the columns of {self.table} changed meanwhile")
        changed_partitions = get_partitions(set(current.files) ^ set(self.basis.files))
        if changed_partitions and layout.partition_by != current.layout.partition_by:
            raise WriteConflictError(
                f"rows of {self.table} changed while it was partitioned anew"
            )
        if self.operation == REORGANIZE:
            stale_partitions = get_partitions(set(self.removed) - set(current.files))
            added = tuple(f for f in self.added if f.partition not in stale_partitions)
            removed = tuple(
                f for f in self.removed if f.partition not in stale_partitions
            )
            return replace(self, layout=layout, added=added, removed=removed)
        if self.layout.partition_by != layout.partition_by:
            raise WriteConflictError(f"{self.table} was partitioned anew meanwhile")
        if self.read_rows and changed_partitions & get_partitions(
            self.added + self.removed
        ):
            raise WriteConflictError(f"rows of {self.table} changed meanwhile")
        return replace(self, layout=layout)

    def to_json(self) -> dict[str, Any]:
        return {
            "table": self.table,
            "operation": self.operation,
            "schema": self.layout.schema.jsonValue(),
            "partition_by": self.layout.partition_by,
            "properties": self.layout.properties,
            "added": [asdict(file) for file in self.added],
            "removed": [asdict(file) for file in self.removed],
        }

    @classmethod
    def from_json(cls, record: Mapping[str, Any]) -> TableEdit:
        schema = StructType.fromJson(record["schema"])
        return cls(
            record["table"],
            record["operation"],
            TableLayout(schema, tuple(record["partition_by"]), record["properties"]),
            tuple(DataFile(**file) for file in record["added"]),
            tuple(DataFile(**file) for file in record["removed"]),
        )


def get_partitions(files: Iterable[DataFile]) -> set[Partition]:
    return {file.partition for file in files}


def total_file_bytes(files: Iterable[DataFile]) -> int:
    return sum(file.size for file in files)
