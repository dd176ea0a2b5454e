"""Tests for single-column and composite primary keys. All messages are synthetic."""

from lakemirror import TableSettings
from lakemirror.operators.changes import read_changes
from tests.support.compare import get_physical_plan, collect_sorted_rows
from tests.support.messages import make_envelope, make_messages_df


def test_catalog_keys_are_encoded_without_interpreted_lambdas(spark):
    primary_keys = {
        ("shop", "one"): ("a",),
        ("shop", "two"): ("b", "a"),
        ("shop", "none"): (),
    }
    row_images = {"a": "1", "b": '"'}, {"a": "[", "b": None}, {"b": ""}
    tables = "one", "two", "none", "unknown"
    messages = make_messages_df(
        spark, *(make_envelope("INSERT", 1, *row_images, table=tb) for tb in tables)
    )
    changes = read_changes(messages, TableSettings(source_keys=primary_keys))
    assert collect_sorted_rows(changes, "tb", "pk") == [
        ("one", "1"),
        ("one", '["["]'),
        ("two", r'["\"","1"]'),
    ]
    assert "lambdafunction" not in get_physical_plan(changes)
