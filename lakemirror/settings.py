"""Sync configuration: per-table settings and storage layout options."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemirror.functions.keys import key_of
from lakemirror.functions.routing import qualified_name

DEFAULT_KEY_COLUMN = "id"
DEFAULT_TRIGGER_SECONDS = 20
DEFAULT_KEY_RANGE_SIZE = 2_000_000

# Per-table config keys are "<db>.<tb>" followed by one of these suffixes.
KEY_SETTING = ".primerKey.name"
KEY_LIST_SETTING = ".primerKey.columns"
STRATEGY_SETTING = ".update.strategy"
KEY_RANGE_SETTING = ".if_rowPartition"
DATE_SETTING = ".datePartition.column"
SETTING_SUFFIXES = (
    KEY_SETTING,
    KEY_LIST_SETTING,
    STRATEGY_SETTING,
    KEY_RANGE_SETTING,
    DATE_SETTING,
)

DELETE_INSERT = "delete_insert"
MERGE = "merge"


@dataclass(frozen=True)
class TableSettings:
    """Per-table overrides, keyed by the logical table's ``db.tb`` name.

    By default a table is keyed by ``id``, is updated by delete-then-insert and has no key ranges.

    Attributes:
        key_lists: composite primary keys. These take precedence over ``key_columns``.
        date_columns: the column used to partition a table by day instead of by shard.
        source_keys: primary key columns from a catalog, keyed by ``(db, physical table)``. If set,
            all other key settings are ignored, and unlisted tables have no key.
    """

    key_columns: Mapping[str, str] = field(default_factory=dict)
    merge_tables: frozenset[str] = frozenset()
    key_range_tables: frozenset[str] = frozenset()
    key_lists: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    date_columns: Mapping[str, str] = field(default_factory=dict)
    source_keys: Mapping[tuple[str, str], tuple[str, ...]] | None = None

    @classmethod
    def parse(cls, entries: Mapping[str, str | None]) -> TableSettings:
        """Parse a flat settings map. Keys match exactly; nulls and unknown keys are skipped."""

        def get_values_by_table(suffix: str) -> dict[str, str]:
            return {
                key.removesuffix(suffix): value
                for key, value in entries.items()
                if key.endswith(suffix) and value is not None
            }

        strategies = get_values_by_table(STRATEGY_SETTING)
        key_range_flags = get_values_by_table(KEY_RANGE_SETTING)
        return cls(
            get_values_by_table(KEY_SETTING),
            frozenset(
                name
                for name, value in strategies.items()
                if value.lower() != DELETE_INSERT
            ),
            frozenset(
                name
                for name, value in key_range_flags.items()
                if value.lower() == "true"
            ),
            {
                name: split_names(value)
                for name, value in get_values_by_table(KEY_LIST_SETTING).items()
            },
            get_values_by_table(DATE_SETTING),
        )

    def key_names(self) -> Column:
        """Return the key column names for rows with ``db``, ``tb`` and ``source_table``."""
        if self.source_keys is not None:
            return _build_table_lookup(
                *self._listed_keys(), F.array().cast("array<string>")
            )
        return _build_table_lookup(
            *self._listed_keys(), F.array(self._only_key_column())
        )

    def key_column(self) -> Column:
        """Return the key column name, or comma-separated names for a composite key."""
        return F.array_join(self.key_names(), ",")

    def key_of(self, get_value: Callable[[Column], Column]) -> Column:
        """Build a row's ``pk`` using ``get_value`` to look up key columns; null if one is missing."""
        table_name, keys_by_table = self._listed_keys()
        key = F.when(F.lit(False), F.lit(None).cast("string"))
        for column_names, tables in _group_tables_by_value(keys_by_table).items():
            key = key.when(
                table_name.isin(tables),
                key_of(column_names, lambda name: get_value(F.lit(name))),
            )
        if self.source_keys is not None:
            return key
        return key.otherwise(get_value(self._only_key_column()))

    def has_key(self, image: Column) -> Column:
        return self.key_of(lambda name: image[name]).isNotNull()

    def merges_on_read(self) -> Column:
        return _is_table_in(self.merge_tables)

    def strategy(self) -> Column:
        return F.when(self.merges_on_read(), MERGE).otherwise(DELETE_INSERT)

    def has_key_ranges(self) -> Column:
        return _is_table_in(self.key_range_tables)

    def _listed_keys(self) -> tuple[Column, Mapping[str, tuple[str, ...]]]:
        """Return a table name expression and a mapping from those names to key columns."""
        if self.source_keys is None:
            return qualified_name(), self.key_lists
        keys_by_table = {
            "\0".join(table): names for table, names in self.source_keys.items()
        }
        return F.concat_ws("\0", "db", "source_table"), keys_by_table

    def _only_key_column(self) -> Column:
        return _build_table_lookup(
            qualified_name(), self.key_columns, F.lit(DEFAULT_KEY_COLUMN)
        )


def split_names(text: str) -> tuple[str, ...]:
    return tuple(name.strip() for name in text.split(","))


def _is_table_in(tables: Iterable[str]) -> Column:
    return qualified_name().isin(sorted(tables)) if tables else F.lit(False)


def _group_tables_by_value(
    values: Mapping[str, str | tuple],
) -> dict[str | tuple, list[str]]:
    tables_by_value: dict[str | tuple, list[str]] = {}
    for name, value in values.items():
        tables_by_value.setdefault(value, []).append(name)
    return tables_by_value


def _build_table_lookup(
    table_name: Column, values: Mapping[str, str | tuple], default: Column
) -> Column:
    """Build an expression that maps each table to its value, with one branch per distinct value."""
    branches = [
        F.when(
            table_name.isin(names),
            F.lit(value if isinstance(value, str) else list(value)),
        )
        for value, names in _group_tables_by_value(values).items()
    ]
    return F.coalesce(*branches, default)


@dataclass(frozen=True)
class SyncOptions:
    """Options that control how changes are applied to lake tables.

    Attributes:
        tables: key column, update strategy and key-range flag per table.
        only_tables: ``(db, tb)`` of the logical tables to sync, or None for all tables.
        soft_deletes: flag deleted rows and keep their last values.
        partial_images: an update sets only the columns present in its row image.
        key_range_size: keys per partition for tables with key ranges enabled. None disables key
            ranges for all tables.
        merge_database_shards: merge ``db_0``, ``db_1``, ... into one table under ``db``.
        keep_change_log: store the full change history in addition to each row's latest state.
        apply_key_changes: delete the row with the old key when an update changes the primary key.
        apply_truncates: apply a TRUNCATE statement by deleting the rows of its shard.
        tidy_every_batches: run lake maintenance from the stream every this many micro-batches.
    """

    tables: TableSettings = field(default_factory=TableSettings)
    only_tables: frozenset[tuple[str, str]] | None = None
    soft_deletes: bool = False
    key_range_size: int | None = DEFAULT_KEY_RANGE_SIZE
    merge_database_shards: bool = False
    keep_change_log: bool = False
    apply_key_changes: bool = False
    apply_truncates: bool = False
    tidy_every_batches: int | None = None
    partial_images: bool = False

    def __post_init__(self) -> None:
        if self.partial_images and (self.soft_deletes or self.apply_key_changes):
            raise ValueError("soft deletes and key changes need whole images")
