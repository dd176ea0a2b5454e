"""Read, append to and rewrite one partitioned Parquet table."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakemirror.frames import cached, join_null_safe, create_local_df, quoted
from lakemirror.lake.manifest import (
    APPEND,
    CHANGE,
    REORGANIZE,
    DataFile,
    TableEdit,
    TableLayout,
    Partition,
    TableState,
)
from lakemirror.lake.naming import (
    HashedValue,
    folder_name,
    encode_folder_name_sql,
    decode_folder_name,
    decode_folder_name_sql,
    overlong_value_sql,
)
from lakemirror.storage import SMALL_ROW_GROUP_OPTIONS, Folder, write_parquet

# Each write gets its own folder, named like a partition so Spark can read many in one scan.
WRITE_FOLDER_COLUMN = "_write"
FILE, ROW_IN_FILE = "_file", "_row_in_file"

# Partition values too long for a folder name are also stored in a column with this prefix.
_LONG_VALUE_PREFIX = "_long_"
_TASK_COLUMN = "_task"

# Maximum number of range predicates pushed down to Parquet per scan.
MAX_SCAN_RANGES = 32

# Rewrites target this file size, but use all cores if each task gets at least MIN_TASK_BYTES.
TARGET_FILE_BYTES = 128 << 20
MIN_TASK_BYTES = 2 << 20

# Reduces a DataFrame to one row per key.
CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class ScanBounds:
    """The partitions and per-partition min/max ranges used to prune a scan for matching rows."""

    column: str
    spans: Sequence[tuple[Any, Any]]
    partitions: Collection[Partition] | None

    def covers(self) -> Column:
        """Build a pushdown predicate that skips row groups and pages outside all ranges."""
        spans = sorted({span for span in self.spans if span[0] is not None})
        step = math.ceil(len(spans) / MAX_SCAN_RANGES) or 1
        groups = (spans[start : start + step] for start in range(0, len(spans), step))
        value = F.col(quoted(self.column))
        ranges = (
            value.between(group[0][0], max(high for _, high in group))
            for group in groups
        )
        return reduce(
            or_, ranges, value.isNull() if (None, None) in self.spans else F.lit(False)
        )


@dataclass(frozen=True)
class Table:
    """A table at a fixed version. Write methods create new files and return an edit to commit."""

    spark: SparkSession
    root: str
    name: str
    layout: TableLayout
    basis: TableState

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def files(self, partitions: Collection[Partition] | None = None) -> list[DataFile]:
        if partitions is None:
            return list(self.basis.files)
        selected = {
            tuple(decode_folder_name(folder_name(value)) for value in p)
            for p in partitions
        }
        return [file for file in self.basis.files if file.partition in selected]

    def after(self, edit: TableEdit) -> Table:
        """Return the table as it will be once ``edit`` is committed."""
        return replace(self, layout=edit.layout, basis=self.basis.after(edit))

    def with_layout(self, layout: TableLayout) -> Table:
        return replace(self, layout=layout)

    def with_properties(self, **properties: Any) -> Table:
        properties = {**self.layout.properties, **properties}
        return self.with_layout(replace(self.layout, properties=properties))

    def widened(self, schema: StructType) -> Table:
        """Evolve the schema with the new columns in ``schema``. Never drops or retypes a column."""
        types = {
            field.name: field.dataType.simpleString() for field in self.layout.schema
        }
        for field in schema:
            new_type = field.dataType.simpleString()
            if types.get(field.name, new_type) != new_type:
                raise ValueError(
                    f"{self.name}: {field.name} is {types[field.name]}, not {new_type}"
                )
        new_fields = [
            StructField(f.name, f.dataType) for f in schema if f.name not in types
        ]
        schema = StructType([*self.layout.schema, *new_fields])
        return self.with_layout(replace(self.layout, schema=schema))

    def read(
        self, files: Sequence[DataFile] | None = None, located: bool = False
    ) -> DataFrame:
        """Read ``files`` (all by default). ``located`` adds ``FILE`` and ``ROW_IN_FILE``."""
        files = self.files() if files is None else files
        schema = self.layout.schema
        partition_by = self.layout.partition_by
        if not files:
            meta_fields = [
                StructField(FILE, StringType()),
                StructField(ROW_IN_FILE, LongType()),
            ]
            return create_local_df(
                self.spark, [], StructType([*schema, *(meta_fields if located else [])])
            )
        folder_fields = [
            StructField(name, StringType())
            for name in (WRITE_FOLDER_COLUMN, *partition_by)
        ]
        data_fields = [field for field in schema if field.name not in partition_by]
        partition_exprs = {name: decode_folder_name_sql(name) for name in partition_by}
        for i, name in enumerate(partition_by):
            if any(isinstance(file.partition[i], HashedValue) for file in files):
                data_fields.append(StructField(_LONG_VALUE_PREFIX + name, StringType()))
                partition_exprs[name] = (
                    f"coalesce({_LONG_VALUE_PREFIX}{name}, {partition_exprs[name]})"
                )
        columns = [
            (
                f"CAST({partition_exprs[f.name]} AS {f.dataType.simpleString()}) AS {f.name}"
                if f.name in partition_by
                else quoted(f.name)
            )
            for f in schema
        ]
        if located:
            path = (
                f"substring_index(_metadata.file_path, '/', {-2 - len(partition_by)})"
            )
            columns += [f"{path} AS {FILE}", f"_metadata.row_index AS {ROW_IN_FILE}"]
        return (
            self.spark.read.schema(StructType(data_fields + folder_fields))
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/{path}" for path in _collapse_paths(files)))
            .selectExpr(*columns)
        )

    def write(
        self,
        df: DataFrame,
        operation: str = APPEND,
        replacing: Sequence[DataFile] | None = None,
        *,
        helper: bool = False,
        arranged: bool = False,
        sort_by: Sequence[str] = (),
    ) -> TableEdit:
        """Write ``df`` to new files, either appending them or ``replacing`` existing files.

        Rows are first rebalanced by the partition columns, and AQE splits large partitions, which
        avoids both small and oversized files. Set ``arranged`` to skip the rebalance and keep the
        partitioning of ``df``. Each file is sorted by ``sort_by``.
        """
        layout = self.widened(df.schema).layout
        partition_by = layout.partition_by
        folder = f"{WRITE_FOLDER_COLUMN}={uuid.uuid4().hex}"
        df = df.withColumns(
            {
                _LONG_VALUE_PREFIX + name: F.expr(overlong_value_sql(name))
                for name in partition_by
            }
            | {name: F.expr(encode_folder_name_sql(name)) for name in partition_by}
        )
        if not arranged:
            df = df.hint("rebalance", *partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*dict.fromkeys([*partition_by, *sort_by]))
        write_parquet(
            df, f"{self.path}/{folder}", partition_by, SMALL_ROW_GROUP_OPTIONS
        )
        sizes = Folder(self.spark, self.path).file_sizes(folder, len(partition_by))
        added = tuple(
            DataFile(path, sizes[path], len(sizes), helper) for path in sorted(sizes)
        )
        removed = tuple(replacing or ())
        read_rows = replacing is not None
        return TableEdit(
            self.name, operation, layout, added, removed, self.basis, read_rows
        )

    def unchanged(self) -> TableEdit:
        """Return a metadata-only edit that records the table's layout."""
        return TableEdit(self.name, REORGANIZE, self.layout, basis=self.basis)

    def overwrite(self, df: DataFrame) -> TableEdit:
        return self.write(df, CHANGE, self.files())

    def upsert(
        self, df: DataFrame, key: Sequence[str], combine: CombineFn
    ) -> TableEdit:
        """Merge ``df`` into the files containing its keys. The table must be unique on ``key``."""
        return self.update_keys(
            df,
            key,
            lambda new, existing: combine(existing.unionByName(new), key),
            df.schema,
        )

    def replace_keys(self, df: DataFrame, key: Sequence[str]) -> TableEdit:
        """Upsert ``df``, overwriting existing rows that have the same key."""
        return self.update_keys(df, key, lambda new, existing: new, df.schema)

    def update_keys(
        self,
        df: DataFrame,
        key: Sequence[str],
        update_fn: Callable[[DataFrame, DataFrame], DataFrame],
        schema: StructType,
    ) -> TableEdit:
        """Replace the rows that match ``df`` on ``key`` with ``update_fn(df, matched_df)``.

        ``update_fn`` must return at most one row per key, with the given ``schema``. The ``key``
        columns are ordered from coarsest to finest.
        """
        table = self.widened(schema)
        range_cols = list(dict.fromkeys([*table.layout.partition_by, *key]))
        with cached(df):
            keys_df = df.select(*key)
            files = table.files_holding(keys_df)
            if not files:
                inserts_df = table.in_key_ranges(
                    update_fn(df, table.read([])), range_cols
                )
                return table.write(
                    inserts_df, APPEND, files, arranged=True, sort_by=key
                )
            existing_df = table.read(files, located=True).drop(ROW_IN_FILE)
            matched_df = join_null_safe(existing_df, keys_df, key, "left_semi")
            updated_df = update_fn(df, matched_df.drop(FILE))
            with cached(
                join_null_safe(updated_df, matched_df.select(*key, FILE), key, "left")
            ) as upserts_df:
                unchanged_df = join_null_safe(existing_df, keys_df, key, "left_anti")
                rewritten_df = table.in_their_files(
                    unchanged_df.unionByName(upserts_df), files
                )
                inserts_df = table.in_key_ranges(
                    upserts_df.filter(F.isnull(FILE)).drop(FILE), range_cols
                )
                output_df = rewritten_df.unionByName(inserts_df)
                return table.write(output_df, CHANGE, files, arranged=True, sort_by=key)

    def in_key_ranges(
        self, df: DataFrame, key: Sequence[str | Column], size_bytes: int | None = None
    ) -> DataFrame:
        """Range-partition ``df`` so that each output file covers one key range.

        Later updates to nearby keys then touch few files. ``size_bytes`` is the estimated size of
        ``df``; without it, AQE chooses the number of partitions.
        """
        if size_bytes is None:
            return df.repartitionByRange(*key)
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(size_bytes / TARGET_FILE_BYTES),
            min(cores, size_bytes // MIN_TASK_BYTES),
            1,
        )
        return df.repartitionByRange(num_tasks, *key)

    def in_their_files(self, df: DataFrame, files: Sequence[DataFile]) -> DataFrame:
        """Repartition the rows whose ``FILE`` is in ``files`` into one partition per source file.

        This preserves each file's key range across rewrites.
        """
        paths = (file.path for file in files)
        tasks_df = create_local_df(
            self.spark, enumerate(paths), f"{_TASK_COLUMN} int, {FILE} string"
        )
        partitioned_df = df.join(tasks_df, FILE).repartitionById(
            len(files), F.col(_TASK_COLUMN)
        )
        return partitioned_df.drop(FILE, _TASK_COLUMN)

    def reach_of(self, df: DataFrame, column: str) -> ScanBounds:
        """Compute the min/max of ``column``, per partition if ``df`` has the partition columns."""
        partition_by = self.layout.partition_by
        has_partition_cols = set(partition_by) <= set(df.columns)
        group_cols = [
            F.col(name).cast("string") for name in partition_by if has_partition_cols
        ]
        stats = (
            df.groupBy(*group_cols, F.isnull(column))
            .agg(F.min(column), F.max(column))
            .collect()
        )
        partitions = (
            {row[: len(group_cols)] for row in stats} if has_partition_cols else None
        )
        return ScanBounds(column, [row[-2:] for row in stats], partitions)

    def files_holding(
        self, keys_df: DataFrame, candidates: Sequence[DataFile] | None = None
    ) -> list[DataFile]:
        """Find the files containing any key in ``keys_df``, using a pruned scan of key columns."""
        if not (self.files() if candidates is None else candidates):
            return []
        bounds = self.reach_of(keys_df, keys_df.columns[-1])
        return self.files_with(
            self.files(bounds.partitions) if candidates is None else candidates,
            lambda df: join_null_safe(
                df.filter(bounds.covers()), keys_df, keys_df.columns, "semi"
            ),
        )

    def files_with(
        self, files: Sequence[DataFile], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[DataFile]:
        """Return the ``files`` with at least one row that passes ``filter_fn``."""
        if not files:
            return []
        matched_df = filter_fn(self.read(files, located=True)).select(FILE).distinct()
        paths = {path for (path,) in matched_df.collect()}
        return [file for file in files if file.path in paths]


def _collapse_paths(files: Sequence[DataFile]) -> Iterator[str]:
    """Yield file paths, collapsing a fully selected write to its folder so Spark lists it once."""
    files_by_write: dict[str, list[DataFile]] = {}
    for file in files:
        files_by_write.setdefault(file.path.partition("/")[0], []).append(file)
    for folder, selected in files_by_write.items():
        is_complete = len(selected) == selected[0].files_in_write
        yield from [folder] if is_complete else (file.path for file in selected)
