"""Erase all rows in a lake that match a set of values in one column, such as user IDs.

The edits replace every file that contains a matching row. Like all replaced files, the originals
remain on disk until the lake's cleanup removes them; ``reports.file_history`` lists them.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import quoted, run_concurrently
from lakemirror.lake.entries import OP, ORDER
from lakemirror.lake.journals import CHANGE_LOG_TABLE, KEYLESS_IMAGES_TABLE
from lakemirror.lake.manifest import DELETE_ONLY, DataFile, TableEdit
from lakemirror.lake.mirror import Mirror, split_base_and_helper_files
from lakemirror.lake.store import Snapshot
from lakemirror.lake.table import ROW_IN_FILE, Table
from lakemirror.operators.envelopes import DELETE
from lakemirror.scratch import staged

_ERASED_COLUMN = "_erased"


def erase_values(snapshot: Snapshot, column: str, values: DataFrame) -> list[TableEdit]:
    """Delete rows whose source ``column`` is in ``values``, a DataFrame with one string column.

    This covers every mirror, earlier row versions in its helper files, the keyless quarantine and
    the change log. A row written by a change is replaced with a tombstone, so that neither an older
    version nor a replayed message can restore it.
    """
    with staged(values.toDF(_ERASED_COLUMN).dropna().distinct()) as erased:
        mirrors = [
            mirror
            for mirror in Mirror.all_in(snapshot)
            if column in mirror.spec.columns
        ]
        jobs = [
            partial(_erase_from_mirror, mirror, column, erased) for mirror in mirrors
        ]
        journals = map(snapshot.table, (KEYLESS_IMAGES_TABLE, CHANGE_LOG_TABLE))
        jobs += [
            partial(_erase_from_journal, journal, column, erased)
            for journal in journals
        ]
        return [edit for edit in run_concurrently(snapshot.spark, jobs) if edit]


def _find_files_with_values(
    table: Table, value_col: Column, erased: DataFrame
) -> list[DataFile]:
    is_erased = value_col == F.col(_ERASED_COLUMN)
    return table.files_with(
        table.files(), lambda df: df.join(erased, is_erased, "left_semi")
    )


def _erase_from_journal(
    table: Table, column: str, erased: DataFrame
) -> TableEdit | None:
    value_col = F.col("image")[column]
    if not (files := _find_files_with_values(table, value_col, erased)):
        return None
    retained_df = table.read(files).join(
        erased, value_col == F.col(_ERASED_COLUMN), "left_anti"
    )
    return table.write(retained_df, DELETE_ONLY, files)


def _erase_from_mirror(
    mirror: Mirror, column: str, erased: DataFrame
) -> TableEdit | None:
    table = mirror.table
    is_retained = F.isnull(_ERASED_COLUMN)
    value_col = F.col(quoted(mirror.spec.columns[column]))
    tombstone_exprs = {
        name: F.when(is_retained, F.col(quoted(name)))
        for name in mirror.spec.columns.values()
    }
    tombstone_exprs[OP] = F.when(is_retained, F.col(OP)).otherwise(DELETE)

    def rewrite_files(group: list[DataFile]) -> TableEdit:
        entries = table.read(group, located=True).join(
            erased, value_col == F.col(_ERASED_COLUMN), "left"
        )
        entries = entries.filter(is_retained | F.isnotnull(ORDER)).withColumns(
            tombstone_exprs
        )
        entries = table.in_their_files(entries.drop(_ERASED_COLUMN, ROW_IN_FILE), group)
        return table.write(
            entries,
            DELETE_ONLY,
            group,
            helper=group[0].helper,
            arranged=True,
            sort_by=mirror.key,
        )

    files = _find_files_with_values(table, value_col, erased)
    edits = [
        rewrite_files(group) for group in split_base_and_helper_files(files) if group
    ]
    added_files = tuple(file for edit in edits for file in edit.added)
    return replace(edits[0], added=added_files, removed=tuple(files)) if edits else None
