"""Copy-on-write and merge-on-read update strategies for mirrors, and table maintenance jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import observe_count, join_null_safe, run_concurrently, union_all
from lakemirror.lake.entries import (
    DB_SHARD,
    FIRST_TS,
    IMAGE_RANK,
    IS_TOMBSTONE,
    KEY_RANGE,
    OP,
    ORDER,
)
from lakemirror.lake.manifest import (
    APPEND,
    CHANGE,
    DELETE_ONLY,
    REORGANIZE,
    DataFile,
    TableEdit,
    total_file_bytes,
    get_partitions,
)
from lakemirror.lake.mirror import Mirror, split_base_and_helper_files
from lakemirror.lake.table import FILE, ROW_IN_FILE, ScanBounds
from lakemirror.scratch import staged

_NEW, _BASE, _HELPER = range(3)


@dataclass(frozen=True)
class IncomingBatch:
    """New entries for one mirror, with their estimated size in bytes and their keys' scan bounds."""

    entries: DataFrame
    size: int
    reach: ScanBounds


@dataclass(frozen=True)
class _MergeImpact:
    """The stored keys and files affected by merging new entries.

    Attributes:
        keys: the keys whose entry changes, each with one base ``FILE`` that contains it, if any.
        files: the files that contain a changed key.
        blended: the files with a stored entry that contributes to a changed key's merged entry.
        has_homeless: whether any changed key is absent from all base files.
        shows_rows: whether any changed key has a live row after the merge.
        hides_rows: whether any changed key had a live row before the merge.
    """

    keys: DataFrame
    files: Sequence[DataFile]
    blended: Sequence[DataFile]
    has_homeless: bool
    shows_rows: bool
    hides_rows: bool


def delete_insert(mirror: Mirror, incoming: IncomingBatch) -> TableEdit:
    """Upsert by rewriting the affected files (copy-on-write), so readers have nothing to merge.

    Requires one incoming entry per key. Late and duplicate entries cause no write, and new keys
    are simply appended. Helper files left by a previous strategy are merged in as well.
    """
    mirror = Mirror(mirror.table.widened(incoming.entries.schema))
    table = mirror.table
    entries = incoming.entries
    reach = incoming.reach
    base, helper = split_base_and_helper_files(table.files(reach.partitions))
    if helper:
        with _compute_merge_impact(mirror, entries, base + helper, reach) as impact:
            changed_df = _select_superseding_entries(mirror, entries, impact).drop(FILE)
            entries = mirror.combine(table.read(helper).unionByName(changed_df))
            return _merge_into_base(
                mirror, entries, incoming.size, base, helper, reach=None
            )
    return _merge_into_base(mirror, entries, incoming.size, base, helper, reach)


def add_to_helper(mirror: Mirror, incoming: IncomingBatch) -> TableEdit:
    """Append changed entries to the helper (merge-on-read), without rewriting existing files."""
    mirror = Mirror(mirror.table.widened(incoming.entries.schema))
    table = mirror.table
    files = mirror.table.files(incoming.reach.partitions)

    def write(entries: DataFrame, operation: str) -> TableEdit:
        entries = table.in_key_ranges(entries, mirror.file_order, incoming.size)
        return table.write(
            entries, operation, [], helper=True, arranged=True, sort_by=mirror.key
        )

    if not files:
        return write(incoming.entries, APPEND)
    with _compute_merge_impact(
        mirror, incoming.entries, files, incoming.reach
    ) as impact:
        if not (impact.files or impact.has_homeless):
            return table.unchanged()
        operation = _classify_operation(impact.hides_rows, impact.shows_rows)
        return write(
            _select_superseding_entries(mirror, incoming.entries, impact).drop(FILE),
            operation,
        )


def merge_helper(mirror: Mirror) -> TableEdit:
    """Compact the entire helper into the base, rewriting only the files that contain its keys."""
    table = mirror.table
    helper = split_base_and_helper_files(mirror.table.files())[1]
    base = split_base_and_helper_files(table.files(get_partitions(helper)))[0]
    entries = mirror.combine(table.read(helper))
    return replace(
        _merge_into_base(mirror, entries, 0, base, helper, reach=None),
        operation=REORGANIZE,
    )


def _classify_operation(replaces_rows: bool, shows_rows: bool) -> str:
    """Classify an edit for incremental readers, which receive the live rows of its new files."""
    if not replaces_rows:
        return APPEND
    return CHANGE if shows_rows else DELETE_ONLY


def _merge_into_base(
    mirror: Mirror,
    entries: DataFrame,
    size_bytes: int,
    base: Sequence[DataFile],
    helper: Sequence[DataFile],
    reach: ScanBounds | None,
) -> TableEdit:
    """Upsert ``entries`` into the ``base`` files and remove the ``helper`` files.

    ``entries`` must have one entry per key and already include the helper's entries.
    """
    table = mirror.table
    size_bytes = size_bytes + total_file_bytes(helper)
    if not base:
        entries = table.in_key_ranges(entries, mirror.file_order, size_bytes)
        operation = _classify_operation(bool(helper), shows_rows=True)
        return table.write(
            entries, operation, helper, arranged=True, sort_by=mirror.key
        )

    with _compute_merge_impact(mirror, entries, base, reach) as impact:
        changed_df, output_dfs = (
            _select_superseding_entries(mirror, entries, impact),
            [],
        )
        may_change_partition = bool(impact.files and mirror.spec.date_column)
        if may_change_partition:
            changed_df = changed_df.withColumn(FILE, F.lit(None).cast("string"))
        if impact.files:
            stored_df = table.read(impact.files, located=True).drop(ROW_IN_FILE)
            unchanged_df = join_null_safe(
                stored_df, impact.keys.drop(FILE), mirror.key, "left_anti"
            )
            output_dfs.append(
                table.in_their_files(unchanged_df.unionByName(changed_df), impact.files)
            )
        if impact.has_homeless or may_change_partition:
            inserts_df = changed_df.filter(F.isnull(FILE)).drop(FILE)
            output_dfs.append(
                table.in_key_ranges(inserts_df, mirror.file_order, size_bytes)
            )
        replaced_files = [*impact.files, *helper]
        if not output_dfs:
            return replace(table.unchanged(), removed=tuple(helper))
        operation = _classify_operation(bool(replaced_files), impact.shows_rows)
        return table.write(
            union_all(output_dfs),
            operation,
            replaced_files,
            arranged=True,
            sort_by=mirror.key,
        )


def _select_superseding_entries(
    mirror: Mirror, entries: DataFrame, impact: _MergeImpact
) -> DataFrame:
    """Return the replacement entry for each changed key, with that key's base ``FILE``, if any."""
    if impact.blended:
        stored_df = mirror.table.read(impact.blended)
        stored_df = join_null_safe(
            stored_df, impact.keys.drop(FILE), mirror.key, "left_semi"
        )
        entries = mirror.combine(stored_df.unionByName(entries))
    return join_null_safe(entries, impact.keys, mirror.key, "inner")


@contextmanager
def _compute_merge_impact(
    mirror: Mirror,
    entries: DataFrame,
    files: Sequence[DataFile],
    reach: ScanBounds | None,
) -> Iterator[_MergeImpact]:
    with staged(_find_changed_keys(mirror, entries, files, reach)) as changed_keys:
        flags = ["blends", "was_live", "is_live", f"{FILE} IS NULL AS is_homeless"]
        rows = (
            changed_keys.selectExpr("explode_outer(paths) AS path", *flags)
            .distinct()
            .collect()
        )
        affected_paths = {row.path for row in rows}
        combine_paths = {row.path for row in rows if row.blends}
        yield _MergeImpact(
            changed_keys.select(*mirror.key, FILE),
            files=[file for file in files if file.path in affected_paths],
            blended=[file for file in files if file.path in combine_paths],
            has_homeless=any(row.is_homeless for row in rows),
            shows_rows=any(row.is_live for row in rows),
            hides_rows=any(row.was_live for row in rows),
        )


def _find_changed_keys(
    mirror: Mirror,
    entries: DataFrame,
    files: Sequence[DataFile],
    reach: ScanBounds | None,
) -> DataFrame:
    """Compare new and stored entries by key and event order, without reading source columns."""
    key, spec = mirror.key, mirror.spec
    state_cols = [
        *key,
        OP,
        ORDER,
        *([FIRST_TS, IMAGE_RANK] if spec.soft_deletes else []),
    ]
    stored_df = union_all(
        [
            mirror.table.read(side_files, located=True).selectExpr(
                *state_cols, FILE, f"{side} AS side"
            )
            for side, side_files in zip(
                (_BASE, _HELPER), split_base_and_helper_files(files)
            )
            if side_files
        ]
    )
    stored_df = stored_df.filter(reach.covers()) if reach else stored_df
    stored_df = join_null_safe(stored_df, entries.select(*key), key, "left_semi")
    combined_df = stored_df.union(
        entries.selectExpr(*state_cols, "string(NULL)", f"{_NEW}")
    )

    def agg_changed_sql(aggregate: str, column: str) -> str:
        """Build a SQL predicate for whether the new entries change the stored entries' aggregate."""
        return f"NOT {aggregate}({column}) <=> {aggregate}(IF(side = {_NEW}, NULL, {column}))"

    is_newer = agg_changed_sql("max", ORDER)
    is_stored = f"max(side) > {_NEW}"
    conditions = [is_newer, f"max(side) = {_BASE} AND count_if(side = {_BASE}) > 1"]
    conditions += (
        [agg_changed_sql("min", FIRST_TS), agg_changed_sql("max", IMAGE_RANK)]
        if spec.soft_deletes
        else []
    )
    conditions += ["true"] if spec.partial_images else []
    needs_stored = (
        "true" if spec.soft_deletes or spec.partial_images else f"NOT ({is_newer})"
    )
    liveness = f"struct({ORDER}, NOT {IS_TOMBSTONE} AS is_live)"
    agg_exprs = (
        f"{' OR '.join(conditions)} AS changes",
        f"{is_stored} AND {needs_stored} AS blends",
        f"max(IF(side = {_NEW}, NULL, {liveness})).is_live AS was_live",
        f"max({liveness}).is_live AS is_live",
        f"min(IF(side = {_BASE}, {FILE}, NULL)) AS {FILE}",
        f"collect_set({FILE}) AS paths",
    )
    return (
        combined_df.groupBy(*reversed(key))
        .agg(*map(F.expr, agg_exprs))
        .filter("changes")
    )


def fold_helper(mirror: Mirror, before_ts: int, keep_deletes_from_ts: int) -> TableEdit:
    """Compact helper changes older than ``before_ts`` into the base.

    Tombstones older than both ``before_ts`` and ``keep_deletes_from_ts`` are purged under either
    update strategy. Set ``keep_deletes_from_ts`` far enough back that no older change can still
    arrive. Soft-deleted rows are always retained. Base files with neither a compacted key nor an
    expired tombstone are not rewritten.
    """
    table, ts = mirror.table, F.col(f"{ORDER}.ts")
    is_eligible = ts < before_ts
    is_expired = F.expr(IS_TOMBSTONE) & is_eligible & (ts < keep_deletes_from_ts)
    if mirror.spec.soft_deletes:
        is_expired = F.lit(False)

    base, helper = split_base_and_helper_files(table.files())
    candidate_files = split_base_and_helper_files(table.files(get_partitions(helper)))[
        0
    ]
    helper_df = table.read(helper)
    eligible_df = helper_df.filter(is_eligible)
    files_to_rewrite = {
        *table.files_holding(
            eligible_df.select(*mirror.key).distinct(), candidate_files
        ),
        *table.files_with(base, lambda entries: entries.filter(is_expired)),
    }
    base = [file for file in base if file in files_to_rewrite]

    merged_df = mirror.merge(table.read(base), eligible_df).filter(~is_expired)
    merged_df = table.in_key_ranges(
        merged_df, mirror.file_order, total_file_bytes(base + helper)
    )
    pending_df, get_pending_count = observe_count(helper_df.filter(~is_eligible))
    writes = [
        lambda: table.write(
            merged_df, REORGANIZE, base + helper, arranged=True, sort_by=mirror.key
        ),
        lambda: table.write(pending_df, helper=True, arranged=True),
    ]
    base_edit, helper_edit = run_concurrently(table.spark, writes)
    # Omit empty helper files, which would still force every reader to merge.
    return replace(
        base_edit,
        added=base_edit.added + (helper_edit.added if get_pending_count() else ()),
    )


def cluster_by_key(mirror: Mirror) -> TableEdit:
    """Rewrite the base so that each file holds one contiguous key range.

    Compaction scatters keys across all files of a partition, so updating even a few adjacent
    keys rewrites most of it. Duplicates of one key may span several files.
    """
    table = mirror.table
    order = [*mirror.file_order, ROW_IN_FILE, FILE]
    base = split_base_and_helper_files(table.files())[0]
    rows = table.in_key_ranges(
        table.read(base, located=True), order, total_file_bytes(base)
    )
    rows = rows.drop(ROW_IN_FILE, FILE)
    return table.write(rows, REORGANIZE, base, arranged=True, sort_by=mirror.key)


def move_to_key_ranges(mirror: Mirror, range_size: int) -> TableEdit:
    """Repartition an existing mirror by key range, keeping tombstones and merging in the helper."""
    files = mirror.table.files()
    layout = mirror.table.layout
    partition_by = (DB_SHARD, KEY_RANGE) if DB_SHARD in mirror.key else (KEY_RANGE,)
    table = mirror.table.with_layout(replace(layout, partition_by=partition_by))
    target = Mirror(table.with_properties(key_range_size=range_size))
    entries = target.partitioned(mirror.current(located=True))
    entries = table.in_key_ranges(
        entries, [*target.file_order, ROW_IN_FILE, FILE], total_file_bytes(files)
    )
    entries = entries.drop(ROW_IN_FILE, FILE)
    return target.table.write(
        entries, REORGANIZE, files, arranged=True, sort_by=target.key
    )
