"""Tests for skew handling: hot keys and partitions are split across tasks with exact results."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemirror.frames import create_local_df
from lakemirror.operators.chains import resolve_chains, jump_pointers
from lakemirror.operators.history import row_versions, with_previous_change
from lakemirror.operators.slices import MIN_SLICE_ROWS_CONF, SLICE, SliceBoundaries
from lakemirror.operators.timeline import (
    Timeline,
    following,
    greatest_before,
    previous,
    scan_transitions,
    sum_before,
    with_previous,
)
from lakemirror.plans.common import read_all_changes
from tests.support.compare import get_physical_plan, collect_sorted_rows

ROWS, SLICE_ROWS = 6000, 100


@pytest.fixture
def skewed(spark, configure):
    """Return rows with one third on a hot key, one third on a null key, and all-null values in some slices."""
    configure(MIN_SLICE_ROWS_CONF, SLICE_ROWS)
    return spark.range(ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key",
        "id DIV 2500 AS ts",
        "id",
        "IF(id % 1000 < 10, hash(id), NULL) AS value",
    )


def test_scans_match_native_window_functions(skewed):
    value = F.col("value")
    actual_df = Timeline.of(skewed, ["key"], ["ts", "id"]).scan(
        a=previous(value),
        b=following(value),
        c=greatest_before(value),
        d=sum_before(value),
    )
    window = Window.partitionBy("key").orderBy("ts", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "*",
        F.last(value, ignorenulls=True).over(preceding_window),
        F.first(value, ignorenulls=True).over(following_window),
        F.max(value).over(preceding_window),
        F.sum(value).over(preceding_window),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_with_previous_matches_native_lag(skewed):
    actual_df = with_previous(
        skewed, ["key"], ["ts", "id"], ["id", "value"], sample_by=["id"]
    )
    lag = F.lag(F.struct("id", "value")).over(Window.partitionBy("key").orderBy("id"))
    assert SLICE in get_physical_plan(actual_df)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.select("*", lag)
    )


def test_transition_scans_match_native_window_functions(skewed):
    value = F.col("value")
    is_transition = ~F.col("previous.value").eqNullSafe(value)
    scans = {"a": previous, "b": following, "c": greatest_before, "d": sum_before}
    scans = {name: scan(value) for name, scan in scans.items()}
    actual_df = scan_transitions(
        skewed, ["key"], ["ts", "id"], ["value"], ["id"], is_transition, **scans
    )
    window = Window.partitionBy("key").orderBy("ts", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    transitions_df = skewed.withColumn(
        "previous", F.lag(F.struct(value)).over(window)
    ).filter(is_transition)
    expected_df = transitions_df.select(
        *skewed.columns,
        F.last(value, ignorenulls=True).over(preceding_window),
        F.first(value, ignorenulls=True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
        F.max(value).over(preceding_window),
        F.sum(value).over(preceding_window),
    )
    assert SLICE in get_physical_plan(actual_df)
    assert collect_sorted_rows(
        actual_df, *skewed.columns, *scans
    ) == collect_sorted_rows(expected_df)


def test_with_previous_handles_duplicates_exceeding_slice_size(spark, configure):
    configure(MIN_SLICE_ROWS_CONF, 10)
    df = spark.range(600).selectExpr("'hot' AS key", "id DIV 60 AS ts")
    lagged_df = with_previous(df, ["key"], ["ts"], ["ts"], sample_by=["ts"])
    transitions = collect_sorted_rows(
        lagged_df.filter("NOT previous.ts <=> ts"), "ts", "previous.ts"
    )
    assert transitions == [(0, None), *((ts, ts - 1) for ts in range(1, 10))]


def test_row_versions_use_one_shuffle_and_are_independent_of_slicing(
    spark, odd, configure
):
    changes = read_all_changes(spark, odd)
    unsliced_df = row_versions(changes)
    assert (
        get_physical_plan(unsliced_df).count("Exchange")
        == get_physical_plan(changes).count("Exchange") + 1
    )
    configure(MIN_SLICE_ROWS_CONF, 2)
    sliced_df = row_versions(changes.union(changes))
    assert SLICE in get_physical_plan(sliced_df)
    assert collect_sorted_rows(sliced_df) == collect_sorted_rows(unsliced_df)


def test_hot_keys_are_split_within_a_single_timestamp(skewed):
    boundaries = SliceBoundaries.from_sample(
        skewed, ["key"], ["ts", "id"], sample_by=["id"]
    )
    slice_sizes_df = boundaries.slice(skewed).groupBy("key", SLICE).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3 * SLICE_ROWS


def test_boundary_sampling_parses_only_sampled_messages(spark, sample, monkeypatch):
    plans = []
    monkeypatch.setattr(
        SliceBoundaries, "of", lambda df, *args: plans.append(get_physical_plan(df))
    )
    with_previous_change(read_all_changes(spark, sample), "op")
    assert plans[0].rindex("from_json") < plans[0].rindex("xxhash64")


def test_resolve_chains_matches_sequential_traversal(spark):
    rng = Random(3)
    successors = {node: node - 1 for node in range(1, 40)}
    successors |= {node: 20 for node in range(40, 140)}
    successors |= {node: rng.randrange(400) for node in range(140, 300)}
    successors |= {300: 301, 301: 300, 302: 302, 303: 300}
    terminal_outcomes = {0: "first end", 304: "second end"}

    def traverse_chain(node):
        for steps in range(len(successors) + 1):
            if node in terminal_outcomes:
                return terminal_outcomes[node], steps
            node = successors.get(node)
        return None

    links = [(node, next_node, None, 1) for node, next_node in successors.items()]
    links += [(node, None, outcome, 0) for node, outcome in terminal_outcomes.items()]
    schema = "node int, next int, outcome string, steps bigint"
    resolved_df = resolve_chains(create_local_df(spark, links, schema))
    expected = sorted(
        (node, *traverse_chain(node)) for node, *_ in links if traverse_chain(node)
    )
    assert collect_sorted_rows(resolved_df, "node", "outcome", "steps") == expected


def test_jump_pointers_distributes_hot_join_key_across_tasks(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    links_df = spark.range(8001).selectExpr(
        "id AS node",
        "IF(id = 0, NULL, 0L) AS next",
        "IF(id = 0, 'root', NULL) AS outcome",
        "1L AS steps",
    )
    result_df = jump_pointers(links_df.filter("outcome IS NULL"), links_df)
    assert collect_sorted_rows(result_df.groupBy("outcome", "steps").count()) == [
        ("root", 2, 8000)
    ]
    assert max(
        collect_sorted_rows(result_df.groupBy(F.spark_partition_id()).count(), "count")
    ) < (2500,)
