"""Tests for streaming reads from a lake table."""

from dataclasses import replace

import pytest
from lakemirror.plans.streams.jobs import lake_follow_rewrites
from tests.support.compare import run_duckdb_query, assert_matches, collect_sorted_rows
from tests.support.messages import delete, insert, update


def test_last_delivery_matches_final_state_of_each_order(spark, odd):
    received_df = lake_follow_rewrites(spark, odd)
    snapshot_df = received_df.filter("delivery = 0").drop("delivery", "channel")
    assert_matches(snapshot_df, odd, "SELECT * FROM lake_trade_order")
    rewritten_rows = set(
        collect_sorted_rows(received_df.filter("delivery = 1"), "dt", "id", "status")
    )
    final_state_sql = "SELECT op, dt, pk, image['status'] FROM last_change_by_id WHERE tb = 'trade_order'"
    for op, *row in run_duckdb_query(odd, final_state_sql):
        expected = set() if op == "DELETE" else {tuple(row)}
        assert {
            actual for actual in rewritten_rows if list(actual[:2]) == row[:2]
        } == expected
