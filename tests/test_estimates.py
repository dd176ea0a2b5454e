"""Tests for approximate and predictive jobs, checked against exact results or held-out days."""

import math
from bisect import bisect_left, bisect_right

import pandas as pd
import pytest

from lakemirror.functions.times import DAY_MS, epoch_ms
from lakemirror.operators.envelopes import data_messages
from lakemirror.operators.forecasts import (
    forecast_hourly_volume,
    build_rewrite_examples,
)
from lakemirror.plans.capacity import jobs
from lakemirror.plans.common import read_all_changes
from lakemirror.sources.capture import Capture
from tests.support.compare import run_duckdb_query, collect_sorted_rows
from tests.support.sessions import get_sample_capture_path


@pytest.fixture(params=["traffic", "odd", "empty"])
def capture(request):
    if request.param == "traffic":
        return get_sample_capture_path("sf0.01")
    return request.getfixturevalue(request.param)


def test_distinct_key_estimates_are_within_five_percent(spark, capture):
    reference_sql = """
        SELECT (db, tb, day), (count(*), count(DISTINCT (dt, pk)))
        FROM (SELECT *, CAST(epoch_ms(ts) AS DATE) AS day FROM change)
        GROUP BY GROUPING SETS ((db, tb, day), (db, tb))"""
    expected = dict(run_duckdb_query(capture, reference_sql))
    for db, tb, day, change_count, estimate in jobs.approx_distinct_keys(
        spark, capture
    ).collect():
        expected_change_count, key_count = expected.pop((db, tb, day))
        assert change_count == expected_change_count
        assert abs(estimate - key_count) <= 0.05 * key_count
    assert not expected


def test_lag_quantiles_are_within_rank_error_tolerance(spark, capture):
    reference_sql = """
        SELECT (db, tb, arrival_date), list_sort(list(arrival_ms - es))
        FROM data_message WHERE es IS NOT NULL GROUP BY db, tb, arrival_date"""
    expected = dict(run_duckdb_query(capture, reference_sql))
    for row in jobs.approx_lag_quantiles(spark, capture).collect():
        lags = expected.pop(tuple(row[:3]))
        assert (row.messages, row.max_ms) == (len(lags), lags[-1])
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for quantile, lag in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= 0.005 * len(lags) + 1
            )
    assert not expected


def test_partition_bounds_cover_all_keys_evenly(spark, capture):
    reference_sql = """
        SELECT (db, tb), list_sort(list(DISTINCT TRY_CAST(pk AS BIGINT))) FROM live_row
        WHERE regexp_full_match(pk, '-?[0-9]+') AND TRY_CAST(pk AS BIGINT) IS NOT NULL
        GROUP BY db, tb"""
    keys_by_table = dict(run_duckdb_query(capture, reference_sql))
    ranges = collect_sorted_rows(
        jobs.auto_partition_bounds(spark, capture, keys_per_range=3)
    )
    assert {row[:2] for row in ranges} == set(keys_by_table)
    for table, keys in keys_by_table.items():
        table_ranges, covered_count = [row[2:] for row in ranges if row[:2] == table], 0
        assert [row[0] for row in table_ranges] == list(
            range(1, min(math.ceil(len(keys) / 3), 64) + 1)
        )
        for _, low, high, count in table_ranges:
            assert (low, high) == (keys[covered_count], keys[covered_count + count - 1])
            assert abs(count - len(keys) / len(table_ranges)) < 1
            covered_count += count
        assert covered_count == len(keys)


def test_forecast_covers_every_hour_of_every_known_table(spark, capture):
    reference_sql = """
        SELECT db, tb, h, count(*) FILTER (ts // 3600000 = epoch(DATE '2024-04-03') / 3600 + h)
        FROM data_message, range(24) hours(h) GROUP BY db, tb, h
        HAVING bool_or(epoch_ms(ts) >= DATE '2024-03-28' AND epoch_ms(ts) < DATE '2024-04-03')"""
    forecast = collect_sorted_rows(jobs.change_volume_forecast(spark, capture))
    assert [row[:4] for row in forecast] == sorted(
        run_duckdb_query(capture, reference_sql)
    )
    assert all(0 <= row[4] < math.inf for row in forecast)


def test_forecast_beats_mean_baseline_without_data_leakage(spark):
    day_ms = epoch_ms("2024-04-03")
    messages = data_messages(
        Capture(spark, get_sample_capture_path("sf0.1")).messages()
    )
    training_df = messages.where(f"ts >= {day_ms - 6 * DAY_MS} AND ts < {day_ms}")
    totals_df = (
        training_df.dropDuplicates(["msg_partition", "msg_offset"])
        .groupBy("db", "tb")
        .count()
    )
    baseline = {(db, tb): count / 144 for db, tb, count in totals_df.collect()}

    forecast = sorted(forecast_hourly_volume(messages, day_ms, 6).collect())
    error = sum(abs(row.actual - row.predicted) for row in forecast)
    assert error <= 0.7 * sum(
        abs(row.actual - baseline[row.db, row.tb]) for row in forecast
    )
    training_only_forecast = sorted(
        forecast_hourly_volume(training_df, day_ms, 6).collect()
    )
    assert [row.predicted for row in training_only_forecast] == [
        row.predicted for row in forecast
    ]


def test_rewrite_labels_are_correct_and_probabilities_are_deterministic(spark, odd):
    reference_sql = """
        SELECT msg_partition, msg_offset, pos, db, tb, EXISTS (
            SELECT 1 FROM change later
            WHERE later.db = c.db AND later.tb = c.tb AND later.pk = c.pk
                AND later.dt IS NOT DISTINCT FROM c.dt
                AND later.event_order > c.event_order AND later.ts - c.ts <= 86400000)
        FROM change c WHERE op <> 'DELETE' AND CAST(epoch_ms(ts) AS DATE) = DATE '2024-04-02'"""
    predictions = collect_sorted_rows(jobs.row_rewrite_prediction(spark, odd))
    assert [row[:6] for row in predictions] == sorted(
        run_duckdb_query(odd, reference_sql)
    )
    assert all(0 <= row[6] <= 1 for row in predictions)
    assert collect_sorted_rows(jobs.row_rewrite_prediction(spark, odd)) == predictions


def test_rewrite_features_do_not_leak_future_data(spark, odd):
    changes = read_all_changes(spark, odd)
    before_cutoff = f"ts < {epoch_ms('2024-04-01')}"
    with_future_df = (
        build_rewrite_examples(changes).where(before_cutoff).drop("rewritten")
    )
    without_future_df = build_rewrite_examples(changes.where(before_cutoff)).drop(
        "rewritten"
    )
    assert collect_sorted_rows(with_future_df) == collect_sorted_rows(without_future_df)


def test_rewrite_prediction_meets_auc_threshold_on_held_out_day(spark):
    predictions_df = jobs.row_rewrite_prediction(
        spark, get_sample_capture_path("sf0.01")
    )
    scores = pd.DataFrame(predictions_df.collect(), columns=predictions_df.columns)
    positives = scores.rewritten.sum()
    negatives = (~scores.rewritten).sum()
    mann_whitney_u = (
        scores.probability.rank()[scores.rewritten].sum()
        - positives * (positives + 1) / 2
    )
    assert mann_whitney_u / (positives * negatives) >= 0.8
