"""Mitigate data skew by splitting oversized groups into slices of roughly equal size.

A window over ``Window.partitionBy(key)`` sends every row of a key to one task, and one hot key,
such as a stock row in a flash sale, can account for a third of a topic. Fixed time buckets don't
help if those rows share a timestamp, so slice boundaries are sampled from the group's own rows.
The boundaries affect only how work is distributed, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemirror.frames import cached, join_null_safe

MIN_SLICE_ROWS_CONF = "spark.lakemirror.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

# Boundaries are collected to the driver and broadcast, so their number is capped.
MAX_SLICE_BOUNDARIES = 1 << 17
SLICES_PER_SHUFFLE_PARTITION = 8
SAMPLED_ROWS_PER_SLICE = 16

SLICE, ENDS_SLICE = "_slice", "_ends_slice"


@dataclass(frozen=True)
class SliceBoundaries:
    """The boundary rows at which each large group is split into slices.

    They are collected once, so that every branch of a plan and every retried task uses the same
    slices.
    """

    points: pa.Table
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        row_count: int,
        weight: int = 1,
    ) -> SliceBoundaries | None:
        """Compute boundaries from ``row_count`` rows that each represent ``weight`` input rows.

        Return None if no group needs splitting.
        """
        spark = rows.sparkSession
        target_slices = SLICES_PER_SHUFFLE_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        slice_rows = max(
            _get_min_slice_rows(spark) // weight,
            row_count // min(target_slices, MAX_SLICE_BOUNDARIES),
        )
        if row_count <= slice_rows:
            return None
        step = _get_sample_step(slice_rows)
        rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
        points = (
            rows.filter(F.hash(*key, *order) % step == 0)
            .select(*key, F.struct(*order).alias("_cut"), rank.alias("_rank"))
            .filter(F.col("_rank") % (slice_rows // step) == 0)
            .limit(MAX_SLICE_BOUNDARIES)
            .groupBy(*key)
            .agg(F.sort_array(F.collect_set("_cut")).alias("_cuts"))
            .toArrow()
        )
        return cls(points, key, order) if points.num_rows else None

    @classmethod
    def from_sample(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        sample_by: Sequence[str],
    ) -> SliceBoundaries | None:
        """Compute boundaries from a sample, for rows that are expensive to compute.

        If the ``sample_by`` columns come directly from the source, Spark pushes the sampling filter
        down and computes only the sampled rows.
        """
        step = _get_sample_step(_get_min_slice_rows(rows.sparkSession))
        # Use a different hash function from ``of`` so that the two samples are independent.
        is_sampled = F.xxhash64(*sample_by) % step == 0
        with cached(rows.filter(is_sampled).select(*key, *order)) as sample:
            return cls.of(sample, key, order, sample.count(), step)

    def slice(self, rows: DataFrame, keep_uncut: bool = True) -> DataFrame:
        """Add each row's ``SLICE`` index (null in unsplit groups) and ``ENDS_SLICE`` flag."""
        sort_key = f"struct({', '.join(self.order)})"
        boundaries = F.broadcast(rows.sparkSession.createDataFrame(self.points))
        rows = join_null_safe(
            rows, boundaries, self.key, "left" if keep_uncut else "inner"
        )
        rows = rows.withColumn(SLICE, F.expr("IF(_cuts IS NULL, NULL, 0)"))
        # Binary search for the number of boundaries that precede the row.
        for bit in reversed(range(max(map(len, self.points["_cuts"])).bit_length())):
            candidate = f"{SLICE} + {1 << bit}"
            is_after_boundary = f"get(_cuts, {candidate} - 1) < {sort_key}"
            rows = rows.withColumn(
                SLICE, F.expr(f"IF({is_after_boundary}, {candidate}, {SLICE})")
            )
        return rows.withColumn(
            ENDS_SLICE, F.expr(f"get(_cuts, {SLICE}) <=> {sort_key}")
        ).drop("_cuts")


def _get_min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS)))


def _get_sample_step(slice_rows: int) -> int:
    return max(1, slice_rows // SAMPLED_ROWS_PER_SLICE)
