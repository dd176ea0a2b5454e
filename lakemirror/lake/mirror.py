"""Read and write mirrors, the lake replicas of logical source tables.

A mirror stores its entries in *base* files, which are read directly, and *helper* (delta) files,
which are merged with the base on read. The delete-insert strategy keeps the helper empty. Writers
only add helper entries that supersede the base, so a key in the helper masks its base rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.frames import (
    join_null_safe,
    create_local_df,
    quoted,
    run_concurrently,
    union_all,
)
from lakemirror.functions.casts import parse_text, cast_columns
from lakemirror.functions.keys import Key, key_of
from lakemirror.functions.routing import key_range
from lakemirror.lake.entries import (
    DAY,
    DB_SHARD,
    FIRST_TS,
    IMAGE,
    IMAGE_RANK,
    IS_TOMBSTONE,
    KEY_RANGE,
    OP,
    ORDER,
    PK,
    RESET_AT,
    SET_AT,
    TABLE_SHARD,
    keep_latest,
    keep_latest_cells,
    keep_latest_values,
    resolve_stored_names,
    with_partial_image_state,
    with_soft_delete_state,
)
from lakemirror.lake.manifest import DataFile, TableEdit, Partition, get_partitions
from lakemirror.lake.naming import HashedValue, relative_table_path
from lakemirror.lake.store import Lake, Snapshot
from lakemirror.lake.table import FILE, Table
from lakemirror.operators.changes import EVENT_ORDER
from lakemirror.operators.envelopes import DELETE

_MAX_POSITION_SQL = (
    f"{2**63 - 1}L AS msg_offset, {2**63 - 1}L AS msg_partition, {2**31 - 1} AS pos"
)
_STATE_COLUMNS = (FIRST_TS, IMAGE_RANK, SET_AT, RESET_AT)
_ENTRY_SCHEMA = (
    "db string, tb string, db_shard string, dt string, range_dt string, part_day string,"
    " first_ts bigint, pk string, op string, ts bigint, msg_offset bigint, msg_partition bigint,"
    " pos int, image map<string,string>"
)

Shards = Collection[str | None]


class NoSuchTable(LookupError):
    """Raised when the lake has no mirror of the requested table."""


@dataclass(frozen=True)
class MirrorSpec:
    """Mirror metadata, stored in the table properties.

    Attributes:
        partial_images: whether an update sets only the columns present in its image.
        date_column: the source column used to partition the mirror by day.
        columns: maps each source column to its stored name.
        types: each source column's ``type`` and the event order in which it was last ``declared``.
        sharded: whether any row has ever had a shard value.
    """

    db: str
    tb: str
    soft_deletes: bool = False
    partial_images: bool = False
    key_range_size: int | None = None
    date_column: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, Mapping] = field(default_factory=dict)
    sharded: bool = False


@dataclass(frozen=True)
class Mirror:
    """A mirror at a fixed version. As with ``Table``, write methods return an edit to commit."""

    table: Table

    @classmethod
    def open(
        cls,
        snapshot: Snapshot,
        db: str,
        tb: str,
        partition_by: Sequence[str] = (TABLE_SHARD,),
        **spec_fields,
    ) -> Mirror:
        """Open the mirror of ``db.tb``, initializing it if it does not exist.

        ``partition_by`` and the ``MirrorSpec`` fields only apply to a new mirror.
        """
        table = snapshot.table(relative_table_path(db, tb), partition_by)
        if table.name in snapshot.states:
            if not cls.describes(table):
                raise ValueError(f"{table.name} is not a copy of a source table")
            return cls(table)
        return cls(table.with_properties(**asdict(MirrorSpec(db, tb, **spec_fields))))

    @classmethod
    def existing(cls, snapshot: Snapshot, db: str, tb: str) -> Mirror:
        if relative_table_path(db, tb) not in snapshot.states:
            raise NoSuchTable(f"the lake has no table {db}.{tb}")
        return cls.open(snapshot, db, tb)

    @staticmethod
    def describes(table: Table) -> bool:
        """Return whether ``table`` is a mirror rather than a log, a view or another plain table."""
        return "columns" in table.layout.properties

    @classmethod
    def all_in(cls, snapshot: Snapshot) -> list[Mirror]:
        tables = map(snapshot.table, sorted(snapshot.states))
        return [cls(table) for table in tables if cls.describes(table)]

    @cached_property
    def spec(self) -> MirrorSpec:
        return MirrorSpec(**self.table.layout.properties)

    @property
    def key(self) -> list[str]:
        spans_databases = DB_SHARD in self.table.layout.partition_by
        return [DB_SHARD, TABLE_SHARD, PK] if spans_databases else [TABLE_SHARD, PK]

    @property
    def shard_columns(self) -> list[str]:
        """The shard and day columns exposed to readers. ``dt`` is omitted until a shard is seen."""
        shard_cols = self.key[:-1] if self.spec.sharded else self.key[:-2]
        return [*shard_cols, DAY] if self.spec.date_column else shard_cols

    @property
    def file_order(self) -> list[str]:
        """The sort order for writes: partition columns followed by the remaining key columns."""
        return list(dict.fromkeys([*self.table.layout.partition_by, *self.key]))

    def with_columns(self, names: Iterable[str], sharded: bool = False) -> Mirror:
        """Register additional source columns and optionally mark the mirror as sharded."""
        columns = resolve_stored_names([*self.spec.columns, *names])
        sharded = sharded or self.spec.sharded
        return Mirror(self.table.with_properties(columns=columns, sharded=sharded))

    def with_types(
        self, declarations: Iterable[tuple[str, str, Sequence[int]]]
    ) -> Mirror:
        """Record ``(column, type, event order)`` for typed reads. The latest declaration wins."""
        types = dict(self.spec.types)
        for name, type_name, order in declarations:
            if name not in types or types[name]["declared"] < list(order):
                types[name] = {"type": type_name, "declared": list(order)}
        return Mirror(self.table.with_properties(types=types)).with_columns(types)

    def read(
        self, *extra: Column, typed: bool = False, shards: Shards | None = None
    ) -> DataFrame:
        """Return the live rows: source columns (strings unless ``typed``), then shard columns."""
        rows = self.as_rows(self.current(shards=shards), *extra)
        if not typed:
            return rows
        types = {
            self.spec.columns[name]: info["type"]
            for name, info in self.spec.types.items()
        }
        return cast_columns(rows, types)

    def read_with_deleted(self) -> DataFrame:
        """Return live and soft-deleted rows, with a deletion flag and timestamp."""
        if not self.spec.soft_deletes:
            raise ValueError(
                f"{self.table.name} does not keep the values of deleted rows"
            )
        return self.current().selectExpr(
            *map(quoted, self.spec.columns.values()),
            *self.shard_columns,
            f"{IS_TOMBSTONE} AS _is_deleted",
            f"IF({IS_TOMBSTONE}, {ORDER}.ts, NULL) AS _deleted_ts",
            FIRST_TS,
        )

    def entries(self, located: bool = False, with_text: bool = False) -> DataFrame:
        """Return the live rows and tombstones in the change schema shared by all mirrors."""
        extra = ([FILE] if located else []) + ([self._row_text()] if with_text else [])
        return self.as_changes(self.current(located), *extra)

    def live_entries(self, shards: Shards | None = None) -> DataFrame:
        return self.as_changes(
            self.current(shards=shards).filter(f"NOT {IS_TOMBSTONE}")
        )

    def as_rows(self, stored_df: DataFrame, *extra: Column) -> DataFrame:
        """Drop tombstones and project stored entries to the schema returned by ``read``."""
        live_df = stored_df.filter(f"NOT {IS_TOMBSTONE}")
        return live_df.select(
            *map(quoted, self.spec.columns.values()), *self.shard_columns, *extra
        )

    def as_changes(self, stored_df: DataFrame, *extra: str) -> DataFrame:
        """Project stored entries to the schema returned by ``entries``."""
        stored_cols = self.table.layout.schema.names
        optional_exprs = [
            f"CAST({name if name in stored_cols else 'NULL'} AS {dtype}) AS {name.lstrip('_')}"
            for name, dtype in (
                (DB_SHARD, "string"),
                (TABLE_SHARD, "string"),
                (KEY_RANGE, "string"),
                (DAY, "string"),
                (FIRST_TS, "bigint"),
            )
        ]
        pairs = ", ".join(f"{name}, {column}" for name, column in self._names_in_sql())
        return stored_df.selectExpr(
            f"{_text(self.spec.db)} AS db",
            f"{_text(self.spec.tb)} AS tb",
            *optional_exprs,
            f"{PK} AS pk",
            f"{OP} AS op",
            *(f"{ORDER}.{name}" for name in EVENT_ORDER),
            f"CAST(map({pairs}) AS map<string,string>) AS image",
            *extra,
        )

    def current(self, located: bool = False, shards: Shards | None = None) -> DataFrame:
        """Return the stored entries with the helper merged in, optionally filtered by shard.

        Partitions without helper files skip the merge.
        """
        base, helper = split_base_and_helper_files(
            self.table.files(self._partitions_of(shards))
        )
        to_merge = get_partitions(helper)
        entries = self.table.read(
            [file for file in base if file.partition not in to_merge], located
        )
        if helper:
            base_df = self.table.read(
                [file for file in base if file.partition in to_merge], located
            )
            entries = entries.unionByName(
                self.merge(base_df, self.table.read(helper, located))
            )
        if shards is None:
            return entries
        shard = F.col(TABLE_SHARD)
        non_null_shards = [value for value in shards if value is not None]
        return entries.filter(
            shard.isin(non_null_shards) | (shard.isNull() & F.lit(None in shards))
        )

    def merge(self, base_df: DataFrame, helper_df: DataFrame) -> DataFrame:
        """Upsert the entries of ``helper_df``, reduced to one per key, into ``base_df``.

        Entries with other keys pass through unchanged, including duplicates. They are read once,
        and are not shuffled if the helper has few enough keys for Spark to broadcast.
        """
        unmatched_df = join_null_safe(
            base_df, helper_df.select(*self.key).distinct(), self.key, "left_anti"
        )
        return unmatched_df.unionByName(self.combine(helper_df))

    def combine(self, entries: DataFrame) -> DataFrame:
        """Reduce ``entries`` to one entry per key."""
        if self.spec.partial_images:
            deduplicate = partial(keep_latest_cells, columns=self.spec.columns)
        else:
            deduplicate = keep_latest_values if self.spec.soft_deletes else keep_latest
        return self.partitioned(deduplicate(entries.drop(KEY_RANGE, DAY), self.key))

    def load(
        self, rows: DataFrame, key_column: Key, read_at: str | None = None
    ) -> TableEdit:
        """Bulk load an earlier copy or a dump as strings, keeping duplicates and null keys.

        In a partitioned mirror, ``dt`` holds the rows' shard values. ``read_at`` names a timestamp
        column recording when each row was read from the source; only later changes replace the row.
        """
        shard_cols = self.key[:-1] if self.table.layout.partition_by else []
        shard_cols = [
            name
            for name in shard_cols
            if name in rows.columns or not self.spec.date_column
        ]
        names = [name for name in rows.columns if name not in (*shard_cols, read_at)]
        mirror = self.with_columns(names, sharded=bool(shard_cols))
        read_ms = (
            f"unix_millis(timestamp({quoted(read_at)}))" if read_at else "bigint(NULL)"
        )
        order_sql = f"struct({read_ms} AS ts, {_MAX_POSITION_SQL})"
        select_exprs = [
            *(
                f"string({quoted(name)}) AS {quoted(mirror.spec.columns[name])}"
                for name in names
            ),
            *(
                f"string({name if shard_cols else 'NULL'}) AS {name}"
                for name in self.key[:-1]
            ),
            f"string(NULL) AS {OP}",
            f"IF({read_ms} IS NULL, NULL, {order_sql}) AS {ORDER}",
        ]
        key = key_of(key_column, lambda name: F.col(quoted(name)).cast("string"))
        entries = rows.select(*map(F.expr, select_exprs), key.alias(PK))
        if self.spec.soft_deletes:
            entries = with_soft_delete_state(entries)
        if self.spec.partial_images:
            stub_image = F.expr(
                f"map({', '.join(f'{_text(name)}, 0' for name in names)})"
            )
            entries = with_partial_image_state(
                entries.withColumn(IMAGE, stub_image)
            ).drop(IMAGE)
        return mirror.append(mirror.partitioned(entries))

    def append(self, entries: DataFrame, size_bytes: int | None = None) -> TableEdit:
        """Append ``entries`` to the base in key order, without checking for existing keys."""
        if split_base_and_helper_files(self.table.files())[1]:
            raise ValueError(
                f"{self.table.name} has a helper, which would hide appended rows"
            )
        # Salt with a row hash so that rows with the same key, or a null key, can span files.
        order = [
            *self.file_order,
            F.xxhash64(*map(quoted, entries.drop(SET_AT).columns)),
        ]
        clustered_df = self.table.in_key_ranges(entries, order, size_bytes)
        return self.table.write(clustered_df, arranged=True, sort_by=self.key)

    def spread_images(self, entries: DataFrame) -> DataFrame:
        """Flatten the ``IMAGE`` map of ``entries`` into this mirror's storage schema."""
        state_cols = [name for name in entries.columns if name in _STATE_COLUMNS]
        value_exprs = [
            f"{IMAGE}[{name}] AS {column}" for name, column in self._names_in_sql()
        ]
        return self.partitioned(
            entries.selectExpr(*value_exprs, *self.key, OP, ORDER, *state_cols)
        )

    def partitioned(self, entries: DataFrame) -> DataFrame:
        """Add the derived key-range or day partition column, if the mirror uses one."""
        if range_size := self.spec.key_range_size:
            numeric_key = parse_text(F.col(PK), "bigint")
            return entries.withColumn(
                KEY_RANGE, key_range(F.col(TABLE_SHARD), numeric_key, range_size)
            )
        if self.spec.date_column is None:
            return entries
        date_col = self.spec.columns.get(self.spec.date_column)
        day = F.expr(
            f"left({quoted(date_col) if date_col in entries.columns else 'NULL'}, 10)"
        )
        return entries.withColumn(DAY, F.when(parse_text(day, "date").isNotNull(), day))

    def _partitions_of(self, shards: Shards | None) -> set[Partition] | None:
        """Return the partitions that may contain ``shards``, or None to scan all partitions."""
        partition_by = self.table.layout.partition_by
        if shards is None or not {TABLE_SHARD, KEY_RANGE} & set(partition_by):
            return None

        def may_match(value: str | HashedValue | None) -> bool:
            if isinstance(value, HashedValue):
                return True
            if KEY_RANGE in partition_by:
                return value is None or any(
                    value.startswith(f"{shard}-") for shard in shards
                )
            return value in shards

        return {
            values
            for values in get_partitions(self.table.files())
            if may_match(values[-1])
        }

    def _row_text(self) -> str:
        """Build the SQL for ``row_text``, sorting the column names once rather than per row."""
        columns = sorted(self.spec.columns.items())
        pairs = "".join(
            f", {_text(name + '=')} || {quoted(stored)}" for name, stored in columns
        )
        return f"concat_ws('|'{pairs}) AS row_text"

    def _names_in_sql(self) -> list[tuple[str, str]]:
        """Return a (source name literal, quoted stored name) SQL pair for each source column."""
        return [
            (_text(name), quoted(stored)) for name, stored in self.spec.columns.items()
        ]


def read_table(
    spark: SparkSession,
    lake_path: str,
    db: str,
    tb: str,
    typed: bool = False,
    shards: Shards | None = None,
) -> DataFrame:
    """Read a logical table's live rows at the current snapshot, isolated from later commits.

    Pass ``shards``, a list of ``dt`` values, to list and read only the files that may contain them.
    """
    mirror = Mirror.existing(Lake(spark, lake_path).snapshot(), db, tb)
    return mirror.read(typed=typed, shards=shards)


def split_base_and_helper_files(
    files: Sequence[DataFile],
) -> tuple[list[DataFile], list[DataFile]]:
    """Split ``files`` into base files and helper files."""
    return [f for f in files if not f.helper], [f for f in files if f.helper]


def create_empty_entries(
    snapshot: Snapshot, located: bool = False, with_text: bool = False
) -> DataFrame:
    extra = (f", {FILE} string" if located else "") + (
        ", row_text string" if with_text else ""
    )
    return create_local_df(snapshot.spark, [], _ENTRY_SCHEMA + extra)


def read_all_entries(
    snapshot: Snapshot, located: bool = False, with_text: bool = False
) -> DataFrame:
    """Read the live rows and tombstones of every mirror in a lake.

    ``located`` adds each entry's file path, and ``with_text`` adds its ``row_text``.
    """
    reads = [
        partial(mirror.entries, located, with_text)
        for mirror in Mirror.all_in(snapshot)
    ]
    entry_dfs = run_concurrently(snapshot.spark, reads)
    return union_all(entry_dfs or [create_empty_entries(snapshot, located, with_text)])


def read_all_live_rows(
    snapshot: Snapshot, located: bool = False, with_text: bool = False
) -> DataFrame:
    return read_all_entries(snapshot, located, with_text).filter(
        f"NOT op <=> '{DELETE}'"
    )


def _text(value: str) -> str:
    """Return ``value`` as a hex-encoded SQL string literal, which needs no escaping."""
    return f"string(X'{value.encode().hex()}')"
