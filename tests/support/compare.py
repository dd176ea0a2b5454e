"""Compare DataFrames with expected rows and DuckDB query results, ignoring row order."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lakemirror.plans.statements import with_shared_ctes
from tests.support.captures import SCHEMAS

# The output schema that each job guarantees to downstream consumers.
RESULT_COLUMNS = json.loads(Path(__file__).with_name("result_columns.json").read_text())


def format_schema(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = df.selectExpr(*columns).collect() if columns else df.collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _connect(capture_path: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for table in SCHEMAS:
        connection.read_parquet(
            str(Path(capture_path) / f"{table}.parquet")
        ).create_view(table)
    return connection


def run_duckdb_query(capture_path: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs."""
    with _connect(capture_path) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def assert_matches(df: DataFrame, capture_path: str, query: str) -> int:
    """Assert that columns and rows (including duplicates) match the query; return the row count."""
    with _connect(capture_path) as connection:
        actual = df.toArrow()
        expected = connection.sql(query).arrow().read_all()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected.select(actual.column_names))
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (
        unexpected or missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"
    return actual.num_rows


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value
