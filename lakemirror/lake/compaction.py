"""Compact many small files into a few evenly sized ones without changing any rows.

Compaction can run concurrently with a sync. Its edit replaces only the files it read, and skips any
partition in which the sync has since replaced one of those files.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import (
    observe_count,
    create_local_df,
    run_concurrently,
    union_all,
)
from lakemirror.lake.entries import ORDER, PK
from lakemirror.lake.manifest import (
    REORGANIZE,
    DataFile,
    TableEdit,
    Partition,
    total_file_bytes,
    get_partitions,
)
from lakemirror.lake.mirror import Mirror, split_base_and_helper_files
from lakemirror.lake.store import Snapshot
from lakemirror.lake.table import FILE, ROW_IN_FILE, Table

DEFAULT_FILES_PER_PARTITION = 16

_TASK_COLUMN = "_task"


@dataclass(frozen=True)
class FileTarget:
    """Target file count per partition: ``count``, adjusted to respect the file size limits."""

    count: int = DEFAULT_FILES_PER_PARTITION
    min_bytes: int | None = None
    max_bytes: int | None = None

    def __post_init__(self) -> None:
        if any(
            n is not None and n < 1
            for n in (self.count, self.min_bytes, self.max_bytes)
        ):
            raise ValueError("file counts and sizes must be positive")

    def files_for(self, total_bytes: int) -> int:
        max_files = total_bytes // self.min_bytes if self.min_bytes else self.count
        min_files = math.ceil(total_bytes / self.max_bytes) if self.max_bytes else 1
        return max(min(self.count, max_files), min_files, 1)


FIXED_COUNT_TARGET = FileTarget()
MIN_SIZE_TARGET = FileTarget(min_bytes=32 << 20)
BOUNDED_SIZE_TARGET = FileTarget(min_bytes=32 << 20, max_bytes=1 << 30)


@dataclass(frozen=True)
class CompactionResult:
    """The edits to commit (empty if nothing was rewritten) and the number of rows they contain."""

    edits: Sequence[TableEdit]
    rows_rewritten: int


def compact(
    table: Table,
    partitions: Collection[Partition] | None = None,
    target: FileTarget = FIXED_COUNT_TARGET,
) -> CompactionResult:
    """Compact some or all partitions in one job, merging in a mirror's helper files."""
    return _rewrite_files(table, table.files(partitions), target)


def compact_lake(
    snapshot: Snapshot,
    target: FileTarget = MIN_SIZE_TARGET,
    skip_compacted: bool = True,
) -> list[TableEdit]:
    """Compact every table.

    By default, skip partitions that are within the target file count and have no helper files.
    """

    def compact_table(table: Table) -> CompactionResult:
        fragmented_partitions = {
            partition
            for partition, files in _group_by_partition(table.files()).items()
            if len(files) > target.files_for(total_file_bytes(files))
            or any(f.helper for f in files)
        }
        return compact(table, fragmented_partitions if skip_compacted else None, target)

    return _for_each_table(snapshot, compact_table)


def tidy_lake(
    snapshot: Snapshot, target: FileTarget = BOUNDED_SIZE_TARGET
) -> list[TableEdit]:
    """Incrementally compact each partition's small files and merge in its helper files.

    A large file is rewritten only if a helper file changes one of its rows, so the cost scales with
    the change volume since the last run rather than the size of the lake. A mirror's new files each
    cover one key range.
    """

    def compact_incrementally(table: Table) -> CompactionResult:
        base_files, helper_files = split_base_and_helper_files(table.files())
        candidates = {
            file for file in base_files if file.size < (target.min_bytes or 0)
        }.union(helper_files)
        if helper_files:
            large_files = [
                file
                for file in table.files(get_partitions(helper_files))
                if file not in candidates
            ]
            changed_keys = (
                table.read(helper_files).select(*Mirror(table).key).distinct()
            )
            candidates.update(table.files_holding(changed_keys, large_files))
        groups = _group_by_partition(
            [file for file in table.files() if file in candidates]
        ).values()
        groups_to_rewrite = [
            files for files in groups if len(files) > 1 or files[0].helper
        ]
        files = [file for files in groups_to_rewrite for file in files]
        return _rewrite_files(table, files, target, by_key=Mirror.describes(table))

    return _for_each_table(snapshot, compact_incrementally)


def _for_each_table(
    snapshot: Snapshot, compact_fn: Callable[[Table], CompactionResult]
) -> list[TableEdit]:
    jobs = [partial(compact_fn, snapshot.table(name)) for name in snapshot.states]
    return [
        edit
        for result in run_concurrently(snapshot.spark, jobs)
        for edit in result.edits
    ]


def _rewrite_files(
    table: Table, files: Sequence[DataFile], target: FileTarget, by_key: bool = False
) -> CompactionResult:
    if not files:
        return CompactionResult([], 0)
    groups = [
        (group, target.files_for(total_file_bytes(group)))
        for group in _group_by_partition(files).values()
    ]
    dfs = []
    if small_groups := [group for group, num_files in groups if num_files == 1]:
        df = _read_merged(
            table, [file for group in small_groups for file in group], table.read
        )
        dfs.append(
            df.repartition(
                len(small_groups), F.struct(F.lit(0), *table.layout.partition_by)
            )
        )
    if large_groups := [
        (group, num_files) for group, num_files in groups if num_files > 1
    ]:
        dfs.append(
            _repartition_by_key_range(table, large_groups)
            if by_key
            else _repartition_evenly(table, large_groups)
        )
    df, get_row_count = observe_count(union_all(dfs))
    sort_key = Mirror(table).key if Mirror.describes(table) else ()
    edit = table.write(df, REORGANIZE, files, arranged=True, sort_by=sort_key)
    return CompactionResult([edit], get_row_count())


def _repartition_by_key_range(
    table: Table, groups: Sequence[tuple[Sequence[DataFile], int]]
) -> DataFrame:
    files = [file for group, _ in groups for file in group]
    df = _read_merged(table, files, partial(table.read, located=True))
    range_columns = [*Mirror(table).file_order, ROW_IN_FILE, FILE]
    return df.repartitionByRange(sum(n for _, n in groups), *range_columns).drop(
        ROW_IN_FILE, FILE
    )


def _repartition_evenly(
    table: Table, groups: Sequence[tuple[Sequence[DataFile], int]]
) -> DataFrame:
    """Distribute the rows of each file group evenly across that group's number of tasks.

    Rows are assigned round-robin by their position in the stored files. This balances the output
    files even if all rows are identical, and keeps the assignment deterministic on task retries.
    """
    files = [file for group, _ in groups for file in group]
    row_counts = dict(table.read(files, located=True).groupBy(FILE).count().collect())
    assignments, total_tasks = [], 0
    for group, num_tasks in groups:
        row_offset = 0
        for file in group:
            assignments.append((file.path, (total_tasks, num_tasks, row_offset)))
            row_offset += row_counts.get(file.path, 0)
        total_tasks += num_tasks
    assignment_type = "struct<first_task: int, hands: int, dealt: bigint>"
    assignments_df = create_local_df(
        table.spark, assignments, f"{FILE} string, _deal {assignment_type}"
    )
    distribution_key = f"_deal.dealt + {ROW_IN_FILE}"
    if any(file.helper for file in files):
        # The merge keeps an arbitrary copy of a duplicated change, so all copies need the same task.
        distribution_key = (
            f"IF({ORDER} IS NULL, {distribution_key}, xxhash64({PK}, {ORDER}))"
        )
    task_id = F.expr(f"int(_deal.first_task + pmod({distribution_key}, _deal.hands))")

    def read_with_task_id(input_files: Sequence[DataFile]) -> DataFrame:
        df = table.read(input_files, located=True).join(assignments_df, FILE)
        return df.withColumn(_TASK_COLUMN, task_id).drop(FILE, ROW_IN_FILE, "_deal")

    return (
        _read_merged(table, files, read_with_task_id)
        .repartitionById(total_tasks, F.col(_TASK_COLUMN))
        .drop(_TASK_COLUMN)
    )


def _read_merged(
    table: Table,
    files: Sequence[DataFile],
    read_fn: Callable[[Sequence[DataFile]], DataFrame],
) -> DataFrame:
    base_files, helper_files = split_base_and_helper_files(files)
    return (
        Mirror(table).merge(read_fn(base_files), read_fn(helper_files))
        if helper_files
        else read_fn(base_files)
    )


def _group_by_partition(files: Sequence[DataFile]) -> dict[Partition, list[DataFile]]:
    groups: dict[Partition, list[DataFile]] = {}
    for file in files:
        groups.setdefault(file.partition, []).append(file)
    return groups
