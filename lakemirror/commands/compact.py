"""The ``compact`` and ``tidy`` commands."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from lakemirror.commands.arguments import Arguments, BadArguments
from lakemirror.lake import compaction
from lakemirror.lake.compaction import (
    FIXED_COUNT_TARGET,
    BOUNDED_SIZE_TARGET,
    FileTarget,
)
from lakemirror.lake.store import Lake

DEFAULT_PARTITION_VALUE = "1970-01-01"

# Status codes of a compaction request.
DONE = "done"
BAD_ARGS = "bad_args"
NO_TABLE = "no_table"
NOT_PARTITIONED = "not_partitioned"


@dataclass(frozen=True)
class CompactionRequest:
    """A request to compact partition ``partition_value`` of table ``path``, or all data if None."""

    path: str
    partition_value: str | None
    target: FileTarget

    @classmethod
    def of(cls, args: Arguments) -> CompactionRequest:
        partition_value = args.text("partitionValue", DEFAULT_PARTITION_VALUE)
        partition_value = partition_value if args.flag("ifPartition") else None
        return cls(
            args.required("path"),
            partition_value,
            _parse_file_target(args, FIXED_COUNT_TARGET),
        )

    def run(self, lake: Lake) -> tuple[str, int | None]:
        """Run the compaction and return its status and the number of rows rewritten.

        The path and partition value are only matched against lake metadata. They are never
        interpolated into a file name or SQL.
        """
        snapshot = lake.snapshot()
        if self.path not in snapshot.states:
            return NO_TABLE, None
        table = snapshot.table(self.path)
        partitions = None
        if self.partition_value is not None:
            if not table.layout.partition_by:
                return NOT_PARTITIONED, None
            file_partitions = (file.partition for file in table.files())
            partitions = {
                values
                for values in file_partitions
                if values[-1] == self.partition_value
            }
        result = compaction.compact(table, partitions, self.target)
        lake.commit(result.edits)
        return DONE, result.rows_rewritten


def run_compaction_request(lake: Lake, argument: str | None) -> tuple[str, int | None]:
    """Run one request from a batch. A rejected request has no side effects and does not raise."""
    try:
        request = CompactionRequest.of(Arguments.parse(argument))
    except BadArguments:
        return BAD_ARGS, None
    return request.run(lake)


def compact(spark: SparkSession, argument: str | None) -> dict:
    """Compact one partition or a whole table into a few evenly sized files."""
    args = Arguments.parse(argument)
    request = CompactionRequest.of(args)
    lake_path = args.text("lakePath", args.text("deltaPath"))
    if lake_path is None:
        lake_path, *table_path_parts = request.path.rstrip("/").rsplit("/", 2)
        request = replace(request, path="/".join(table_path_parts))
    status, rows_rewritten = request.run(Lake(spark, lake_path))
    if status != DONE:
        raise BadArguments(f"cannot compact {args.text('path')}: {status}")
    return {"rows_rewritten": rows_rewritten}


def tidy(spark: SparkSession, argument: str | None) -> dict:
    """Compact small files across a lake and merge helper tables into their base tables."""
    args = Arguments.parse(argument)
    target = _parse_file_target(args, BOUNDED_SIZE_TARGET)
    result = args.lake(spark).write(
        lambda snapshot: compaction.tidy_lake(snapshot, target)
    )
    return {"version": result.version}


def _parse_file_target(args: Arguments, default: FileTarget) -> FileTarget:
    return FileTarget(
        args.count("numFilesPerPartition", default.count),
        args.count("minFileBytes", default.min_bytes),
        args.count("maxFileBytes", default.max_bytes),
    )
