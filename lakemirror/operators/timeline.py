"""Exact ordered window functions, evaluated per slice to handle skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakemirror.frames import join_null_safe
from lakemirror.operators.slices import ENDS_SLICE, SLICE, SliceBoundaries
from lakemirror.scratch import materialize, materialize_with_count

_EDGE_COLUMN = "_edge"


def with_previous(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    sample_by: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``columns``.

    Only duplicate rows may tie in ``order``. The last row of each slice is copied into the next
    slice, so a single pass is enough. These boundary rows are selected eagerly by
    ``SliceBoundaries.from_sample`` and must still be in the input when the result is evaluated.
    """
    boundaries = SliceBoundaries.from_sample(rows, key, order, sample_by)
    return _with_previous_per_slice(rows, key, order, columns, boundaries).drop(SLICE)


def scan_transitions(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    sample_by: Sequence[str],
    is_turn: Column,
    **scans: WindowScan,
) -> DataFrame:
    """Filter the output of ``with_previous`` by ``is_turn`` and compute ``scans`` over those rows.

    The rows are shuffled once, then compared, filtered and scanned within their slices. Results
    from the rest of a group add one row per slice, and so at most two per boundary.
    """
    boundaries = SliceBoundaries.from_sample(rows, key, order, sample_by)
    transitions = (
        _with_previous_per_slice(rows, key, order, columns, boundaries)
        .filter(is_turn)
        .drop("previous")
    )
    transitions = transitions.withColumns(
        {name: scan.value for name, scan in scans.items()}
    )
    window = _slice_window(key, boundaries).orderBy(*order)
    if boundaries is None:
        return transitions.withColumns(
            {name: scan.over(name, window) for name, scan in scans.items()}
        )

    within_slice = {
        f"_near_{name}": scan.over(name, window) for name, scan in scans.items()
    }
    transitions = materialize(transitions.withColumns(within_slice))
    cross_slice = _scan_across_slices(
        transitions.filter(F.isnotnull(SLICE)), key, order, scans
    )
    joined = join_null_safe(
        transitions.drop(*scans), F.broadcast(cross_slice), [*key, SLICE], "left"
    )
    merged = {name: scan.merged(f"_near_{name}", name) for name, scan in scans.items()}
    return joined.withColumns(merged).drop(SLICE, *within_slice)


def _slice_window(key: Sequence[str], boundaries: SliceBoundaries | None) -> WindowSpec:
    return Window.partitionBy(*reversed(key), *([] if boundaries is None else [SLICE]))


def _with_previous_per_slice(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    boundaries: SliceBoundaries | None,
) -> DataFrame:
    previous_row = F.lag(F.struct(*columns)).over(
        _slice_window(key, boundaries).orderBy(*order)
    )
    if boundaries is None:
        return rows.withColumn("previous", previous_row)
    return (
        boundaries.slice(rows)
        .withColumn(
            _EDGE_COLUMN, F.expr(f"explode(IF({ENDS_SLICE}, array(0, 1), array(0)))")
        )
        .withColumn(SLICE, F.col(SLICE) + F.col(_EDGE_COLUMN))
        .withColumn("previous", previous_row)
        .filter(F.col(_EDGE_COLUMN) == 0)
        .drop(ENDS_SLICE, _EDGE_COLUMN)
    )


def _scan_across_slices(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    scans: dict[str, WindowScan],
) -> DataFrame:
    """Return one row per slice with the scan results over the other slices of its group."""
    sort_key = f"struct({', '.join(order)})"
    summaries = [
        F.expr(scan.summary.format(value=name, order=sort_key)).alias(name)
        for name, scan in scans.items()
    ]
    group_window = Window.partitionBy(*key).orderBy(SLICE)
    slices = rows.groupBy(SLICE, *key).agg(*summaries)
    return slices.withColumns(
        {name: scan.over(name, group_window) for name, scan in scans.items()}
    )


@dataclass(frozen=True)
class WindowScan:
    """A window function over either the preceding or the following rows.

    It is defined by SQL templates with ``{value}`` and ``{order}`` placeholders.
    ``summary`` aggregates a slice to a single value that represents all of its rows.
    ``merge`` combines the within-slice result, ``{near}``, with the cross-slice result, ``{far}``.
    """

    value: Column
    function: str
    summary: str
    merge: str = "coalesce({near}, {far})"
    framed: bool = False

    def over(self, column: str, window: WindowSpec) -> Column:
        if self.framed:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.expr(self.function.format(value=column)).over(window)

    def merged(self, within_slice: str, cross_slice: str) -> Column:
        return F.expr(self.merge.format(near=within_slice, far=cross_slice))


def previous(value: Column) -> WindowScan:
    """Build a scan for the last non-null ``value`` among preceding rows."""
    summary = "max_by({value}, IF({value} IS NULL, NULL, {order}))"
    return WindowScan(value, "lag({value}) IGNORE NULLS", summary)


def following(value: Column) -> WindowScan:
    """Build a scan for the first non-null ``value`` among following rows."""
    summary = "min_by({value}, IF({value} IS NULL, NULL, {order}))"
    return WindowScan(value, "lead({value}) IGNORE NULLS", summary)


def greatest_before(value: Column) -> WindowScan:
    """Build a scan for the maximum ``value`` among preceding rows; null if there are none."""
    return WindowScan(
        value, "max({value})", "max({value})", "greatest({near}, {far})", framed=True
    )


def sum_before(value: Column) -> WindowScan:
    """Build a scan that sums the integer ``value`` over preceding rows; null if there are none."""
    merge = "coalesce({near} + {far}, {near}, {far})"
    return WindowScan(
        value.cast("bigint"), "sum({value})", "sum({value})", merge, framed=True
    )


@dataclass(frozen=True)
class Timeline:
    """Materialized rows, grouped by ``key`` and sorted by an ``order`` unique within each group.

    Each slice needs only one aggregated value from the slices before or after it. That value is
    passed in through sentinel rows added at the start and end of the slice.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> Timeline:
        rows, row_count = materialize_with_count(rows)
        return cls(rows, key, order, SliceBoundaries.of(rows, key, order, row_count))

    def scan(self, **scans: WindowScan) -> DataFrame:
        """Add one column per scan, computed over each row's entire group."""
        inputs = {
            _EDGE_COLUMN: F.lit(0),
            **{name: scan.value for name, scan in scans.items()},
        }
        rows = self.rows.withColumns(inputs)
        if self.cuts is not None:
            sliced = self.cuts.slice(rows, keep_uncut=False)
            cross_slice = _scan_across_slices(sliced, self.key, self.order, scans)
            sentinel_rows = cross_slice.withColumn(
                _EDGE_COLUMN, F.expr("explode(array(-1, 1))")
            )
            rows = self.cuts.slice(rows).unionByName(
                sentinel_rows, allowMissingColumns=True
            )
        window = _slice_window(self.key, self.cuts).orderBy(_EDGE_COLUMN, *self.order)
        rows = rows.withColumns(
            {name: scan.over(name, window) for name, scan in scans.items()}
        )
        return rows.filter(F.col(_EDGE_COLUMN) == 0).drop(
            SLICE, ENDS_SLICE, _EDGE_COLUMN
        )
