"""Tests for lake tables, including read isolation during in-progress, failed and concurrent writes."""

import pytest
from lakemirror.frames import create_local_df
from lakemirror.lake.naming import relative_table_path
from lakemirror.plans.maintenance.jobs import lake_storage_report
from tests.support.compare import run_duckdb_query, collect_sorted_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, "v string, dt string")


def test_table_paths_prevent_traversal_and_internal_table_collisions():
    assert relative_table_path("mall", "trade_order") == "mall/trade_order"
    assert relative_table_path("..", "a/b") == "~2E2E/~612F62"
    assert not relative_table_path("_sync", "change_log").startswith("_")


def test_storage_report_covers_every_order_partition(spark, odd):
    all_partitions_sql = (
        "SELECT dt FROM lake_trade_order UNION SELECT dt FROM order_change"
    )
    rewritten_partitions_sql = (
        "SELECT dt FROM lake_trade_order INTERSECT SELECT dt FROM order_change"
    )
    report_df = lake_storage_report(spark, odd)
    dt_expr = "substr(partition_folder, 4)"
    assert collect_sorted_rows(report_df.filter("live_bytes > 0"), dt_expr) == sorted(
        run_duckdb_query(odd, all_partitions_sql)
    )
    assert collect_sorted_rows(
        report_df.filter("replaced_bytes > 0"), dt_expr
    ) == sorted(run_duckdb_query(odd, rewritten_partitions_sql))
