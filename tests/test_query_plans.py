"""Tests for physical plan properties that determine how jobs scale on a large cluster."""

import pytest

from lakemirror import TableSettings
from lakemirror.operators.changes import get_latest_changes, read_changes
from lakemirror.plans.audits import jobs as audits
from lakemirror.plans.capacity import jobs as capacity
from lakemirror.plans.history import jobs as history
from lakemirror.plans.ingest import jobs as ingest
from lakemirror.plans.maintenance import jobs as maintenance
from lakemirror.plans.schemas import jobs as schemas
from lakemirror.sources.capture import Capture
from lakemirror.sources.topic import filter_by_arrival_time
from tests.support.compare import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        ingest.dml_filter,
        ingest.row_explode,
        ingest.envelope_dedup,
        history.table_as_of,
        history.net_change_feed,
        history.key_change_apply,
        schemas.schema_derive,
        audits.cross_shard_key_conflicts,
        capacity.daily_table_growth,
        capacity.column_profile,
    ],
)
def test_plan_parses_payload_once_and_avoids_expensive_operators(spark, sample, job):
    plan = get_physical_plan(job(spark, sample))
    assert plan.count("from_json(StructField(items") == 1
    for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert operator not in plan


def test_latest_changes_are_partially_aggregated_before_single_shuffle(spark, sample):
    changes = read_changes(Capture(spark, sample).topic.read(spark), TableSettings())
    post_shuffle, pre_shuffle = get_physical_plan(get_latest_changes(changes)).split(
        "Exchange"
    )
    assert "max_by" in post_shuffle and "partial_max_by" in pre_shuffle


def test_arrival_time_filter_is_pushed_down(spark, sample):
    messages = filter_by_arrival_time(
        Capture(spark, sample).topic.read(spark), from_ms=0
    )
    assert "GreaterThanOrEqual(msg_time" in get_physical_plan(messages)


def test_row_count_reads_only_the_partition_column(spark, sample):
    plan = get_physical_plan(maintenance.table_row_count(spark, sample))
    read_schemas = {line.partition("ReadSchema: ")[2] for line in plan.splitlines()}
    assert read_schemas == {"", "struct<>", "struct<dt:string>"}
