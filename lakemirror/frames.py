"""General-purpose DataFrame utilities with no CDC-specific logic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CONCURRENT_JOBS_CONF = "spark.lakemirror.concurrentJobs"
DEFAULT_MAX_CONCURRENT_JOBS = 64


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{quoted(name)} string" for name in names)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of job metadata via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(rows: DataFrame, schema: str | StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema`` by name, filling missing ones with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_columns = set(rows.columns)
    return rows.select(
        *(
            (
                F.col(quoted(field.name))
                if field.name in existing_columns
                else F.lit(None)
            )
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name as a balanced tree, keeping plan analysis fast for many inputs."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on same-named join keys using null-safe equality."""
    right_aliases = {name: f"_right_{index}" for index, name in enumerate(on)}
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    )
    return joined_df.drop(*right_aliases.values())


def drop_exact_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming that rows with the same key are identical.

    Comparing whole rows lets Spark use hash rather than sort aggregation, but Spark cannot
    compare map columns.
    """
    has_maps = "map<" in rows.schema.simpleString()
    return rows.dropDuplicates(list(key)) if has_maps else rows.distinct()


def last_per(rows: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """Return the full row with the highest ``order`` value for each key.

    Partial aggregation means that a hot key shuffles only one row per task. List ``key`` columns
    from coarsest to finest; they are reversed because Spark sorts fastest in that order.
    """
    value_columns_sql = ", ".join(
        quoted(name) for name in rows.columns if name not in key
    )
    latest_row = F.max_by(F.expr(f"struct({value_columns_sql})"), order).alias("_last")
    return rows.groupBy(*reversed(key)).agg(latest_row).select(*key, "_last.*")


def observe_count(
    rows: DataFrame, count_expr: str = "count(1)"
) -> tuple[DataFrame, Callable[[], int]]:
    """Return ``rows`` with ``count_expr`` observed, and a callable to read the metric.

    The metric is available once the rows are written, without an extra job. Do not shuffle
    downstream: if the shuffle is empty, Spark prunes it from the plan along with the observation.
    """
    observation = Observation()
    observed_df = rows.observe(observation, F.expr(count_expr).alias("count"))
    return observed_df, lambda: observation.get.get("count") or 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that small jobs do not leave cores idle."""
    default_workers = min(
        2 * spark.sparkContext.defaultParallelism, DEFAULT_MAX_CONCURRENT_JOBS
    )
    max_workers = int(spark.conf.get(CONCURRENT_JOBS_CONF, str(default_workers)))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
