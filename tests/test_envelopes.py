"""Test message parsing, rejection and routing."""

import json

from lakemirror import TableSettings
from lakemirror.frames import create_local_df
from lakemirror.functions.routing import (
    database_shard,
    logical_database,
    logical_table,
    table_shard,
)
from lakemirror.operators.changes import (
    keyless_images,
    get_last_image_per_message,
    get_latest_changes,
)
from lakemirror.operators.envelopes import (
    prefilter_messages,
    parse_envelopes,
    rejected_messages,
)
from tests.support.compare import collect_sorted_rows
from tests.support.messages import (
    make_changes_df,
    delete,
    make_envelope,
    insert,
    make_messages_df,
    update,
)


def test_splits_physical_name_into_logical_table_and_shard(spark):
    routes = {
        "orders_202104": ("orders", "202104"),
        "orders_007_new": ("orders", "007"),
        "orders_new": ("orders", None),
        "orders_new_07": ("orders_new", "07"),
        "orders_new_new": ("orders_new", None),
        "orders_NEW": ("orders_NEW", None),
        "orders2021": ("orders2021", None),
        "t_12_1": ("t_12", "1"),
        "t_": ("t_", None),
        "t_٣": ("t_٣", None),
        "t_1\n": ("t_1\n", None),
        "_5": ("", "5"),
    }
    names_df = create_local_df(spark, zip(routes), "name string")
    rows = names_df.select("name", logical_table("name"), table_shard("name")).collect()
    assert {name: (table, shard) for name, table, shard in rows} == routes


def test_database_routing_strips_shard_but_not_new_suffix(spark):
    routes = {
        "pay_07": ("pay", "07"),
        "pay7": ("pay7", None),
        "pay_1_new": ("pay_1_new", None),
    }
    names_df = create_local_df(spark, zip(routes), "name string")
    rows = names_df.select(
        "name", logical_database("name"), database_shard("name")
    ).collect()
    assert {name: (db, shard) for name, db, shard in rows} == routes


def test_rejects_invalid_messages_with_first_matching_reason(spark):
    valid = json.dumps(insert(1, "1", "é"), ensure_ascii=False).encode()
    # Synthetic payloads, deliberately corrupted.
    cases = [
        (None, "empty", None),
        (b"", "empty", None),
        (b"  ", "not_object", None),
        (valid[:-1], "not_object", None),
        (valid + b" trailing", "not_object", None),
        (valid + b"," + valid, "not_object", None),
        (valid + b"]}", "not_object", None),
        (b"[" + valid + b"]", "not_object", None),
        (valid.replace(b'"', b"'"), "not_object", None),
        (valid.replace("é".encode(), b"\xc3"), "not_object", None),
        (valid.replace("é".encode(), b"\xed\xa0\x80"), "not_object", None),
        (b"{}", "no_type", None),
        ({"type": "delete"}, "missing_member", "database"),
        (insert(None, "1", sqlType=None), "missing_member", "ts"),
    ]
    valid_payloads = [
        valid,
        insert(1, "1", "\N{REPLACEMENT CHARACTER}"),
        {"type": "ALTER"},
    ]
    messages_df = make_messages_df(
        spark, *(payload for payload, *_ in cases), *valid_payloads
    )
    rejected_df = rejected_messages(parse_envelopes(messages_df))
    assert collect_sorted_rows(rejected_df, "msg_offset", "reason", "member_name") == [
        (offset, reason, field) for offset, (_, reason, field) in enumerate(cases)
    ]
    assert collect_sorted_rows(rejected_df.filter("msg_offset = 9"), "payload") == [
        (cases[9][0],)
    ]


def test_parses_unquoted_json_values_as_strings(spark):
    image = {"id": 7, "big": 2**70, "flag": False, "none": None}
    (change,) = make_changes_df(spark, make_envelope("INSERT", 1, image)).collect()
    assert change.image == {"id": "7", "big": str(2**70), "flag": "false", "none": None}


def test_very_long_value_is_not_truncated(spark):
    changes_df = make_changes_df(spark, insert(1, "1", "x" * 25_000_000))
    assert collect_sorted_rows(changes_df, "length(image.v)") == [(25_000_000,)]


def test_reports_each_keyless_image_once_with_reason(spark):
    message = make_envelope(
        "INSERT", 1, {"id": "1"}, {"id": "1"}, {"code": None}, {"code": ""}
    )
    envelopes_df = parse_envelopes(make_messages_df(spark, message), images=True)
    keyless_df = keyless_images(
        envelopes_df.union(envelopes_df), TableSettings({"shop.item": "code"})
    )
    expected = [(0, "key_missing"), (1, "key_missing"), (2, "key_null")]
    assert collect_sorted_rows(keyless_df, "pos", "reason") == expected


def test_keeps_last_image_per_key_within_each_message(spark):
    duplicate_key_message = make_envelope(
        "UPDATE", 1, {"id": "1", "v": "a"}, {"id": "2"}, {"id": 1, "v": "b"}
    )
    changes_df = make_changes_df(spark, duplicate_key_message, update(1, "1", "c"))
    deduped_df = get_last_image_per_message(changes_df.union(changes_df))
    assert collect_sorted_rows(deduped_df, "msg_offset", "pk", "images", "image.v") == [
        (0, "1", 2, "b"),
        (0, "2", 1, None),
        (1, "1", 1, "c"),
    ]


def test_latest_change_orders_by_event_time_then_offset_regardless_of_op(spark):
    changes_df = make_changes_df(
        spark,
        update(9, "1", "new"),
        update(5, "1", "late"),
        delete(5, "2"),
        insert(5, "2", "back"),
    )
    assert collect_sorted_rows(get_latest_changes(changes_df), "pk", "image.v") == [
        ("1", "new"),
        ("2", "back"),
    ]


def test_prefilter_keeps_json_escaped_table_names(spark):
    escaped = json.dumps(insert(1, "1")).replace("item", "\\" + "u0069tem").encode()
    messages_df = make_messages_df(
        spark, insert(1, "1"), escaped, insert(1, "1", table="other")
    )
    assert collect_sorted_rows(
        prefilter_messages(messages_df, ["item"]), "msg_offset"
    ) == [(0,), (1,)]
    assert prefilter_messages(messages_df, ["it'em"]).count() == 3


def test_rejects_json_injection_that_closes_parser_wrapper(spark):
    # Simulated injection attack: a valid envelope, a guessed end marker, then trailing garbage.
    payload = (
        json.dumps(insert(1, "1")).encode() + b',{"type":"end of payload"}]} garbage'
    )
    envelopes_df = parse_envelopes(make_messages_df(spark, payload))
    assert collect_sorted_rows(rejected_messages(envelopes_df), "reason") == [
        ("not_object",)
    ]
