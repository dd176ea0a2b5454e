"""Tests for topics, archives and catalogs. Hosts and credentials are fake; no connections are made."""

import json
from unittest.mock import Mock

import pytest

from lakemirror import LATEST, ArchiveTopic, FileTopic, KafkaTopic
from lakemirror.commands.arguments import Arguments
from lakemirror.commands.sync import load_source_catalog
from lakemirror.frames import create_local_df
from lakemirror.functions.times import DAY_MS
from lakemirror.sources.archive import write_archive
from lakemirror.sources.capture import Capture
from lakemirror.sources.catalog import (
    JdbcConnection,
    read_jdbc_table_schema,
    read_catalog,
    get_source_table_schema,
)
from lakemirror.sources.topic import MESSAGE_SCHEMA, from_kafka_records
from tests.support.compare import collect_sorted_rows
from tests.support.messages import START_MS, insert, make_record

TEST_CONNECTION = JdbcConnection("db.example", 3306, "reader", "made-up password")


def test_archive_round_trip_is_lossless(spark, odd, tmp_path):
    messages = Capture(spark, odd).topic.read(spark)
    write_archive(messages, str(tmp_path))
    assert collect_sorted_rows(
        ArchiveTopic(str(tmp_path)).read(spark)
    ) == collect_sorted_rows(messages)
    assert (tmp_path / "arrival_date=2024-03-28").is_dir()


def test_timestamp_position_resolves_to_highest_offset_received(spark, inbox):
    arrivals = [(5, 0, 0), (6, 0, 2), (7, 0, 0), (8, 0, 2), (3, 1, 2)]
    inbox.deliver(
        make_record(b"", offset, partition, START_MS + day * DAY_MS)
        for offset, partition, day in arrivals
    )
    topic = FileTopic(inbox.topic.path)
    timestamp_ms = START_MS + DAY_MS
    assert collect_sorted_rows(topic.read(spark, start=timestamp_ms), "msg_offset") == [
        (3,),
        (8,),
    ]
    assert collect_sorted_rows(topic.read(spark, end=timestamp_ms), "msg_offset") == [
        (5,),
        (6,),
        (7,),
    ]


def test_kafka_positions_map_to_connector_options():
    topic = KafkaTopic("broker.example:9092", "changes", {"failOnDataLoss": "true"})
    assert topic.source_options(LATEST) == {
        "failOnDataLoss": "true",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "changes",
        "startingOffsets": "latest",
    }
    bounded_options = topic.source_options({0: 5}, 1234)
    assert json.loads(bounded_options["startingOffsets"]) == {"changes": {"0": 5}}
    assert bounded_options["endingTimestamp"] == "1234"


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages = from_kafka_records(
        create_local_df(spark, [(b"k", b"\xff", 3, 9, None)], schema)
    )
    assert messages.dtypes == create_local_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert collect_sorted_rows(messages) == [(9, 3, None, "k", b"\xff")]


def test_catalog_schema_is_ordered_by_ordinal_position(spark):
    columns = [
        ("shop", "item", "price", 2, "DECIMAL", "decimal(8,2)", "YES", ""),
        ("shop", "item", "id", 1, "bigint", "bigint unsigned", "NO", "PRI"),
        ("shop", "item", "area", 3, "polygon", "polygon", "YES", ""),
        ("shop", "Item", "other", 1, "int", "int", "NO", "PRI"),
    ]
    schema = (
        "TABLE_SCHEMA string, TABLE_NAME string, COLUMN_NAME string, ORDINAL_POSITION long,"
        " DATA_TYPE string, COLUMN_TYPE string, IS_NULLABLE string, COLUMN_KEY string"
    )
    session = Mock()
    session.read.format("jdbc").options().load.return_value = create_local_df(
        spark, columns, schema
    )
    catalog = read_catalog(session, TEST_CONNECTION)
    actual_schema = get_source_table_schema(catalog, "shop", "item").simpleString()
    assert actual_schema == "struct<id:decimal(20,0),price:decimal(8,2),area:string>"
    with pytest.raises(LookupError):
        get_source_table_schema(catalog, "shop", "missing")


def test_jdbc_lookup_quotes_identifiers_and_repr_omits_password():
    session = Mock()
    read_jdbc_table_schema(session, TEST_CONNECTION, "shop", "a`b")
    session.read.format("jdbc").options.assert_called_once_with(
        url="jdbc:mysql://db.example:3306",
        user="reader",
        password="made-up password",
        dbtable="`shop`.`a``b`",
    )
    assert "password" not in repr(TEST_CONNECTION)


def test_kafka_readers_set_min_partitions_to_split_hot_partitions():
    session = Mock()
    topic = KafkaTopic("broker.example:9092", "changes")
    session.sparkContext.defaultParallelism = 100
    topic.read(session)
    topic.stream(session, LATEST, "unused")
    for reader in (session.read, session.readStream):
        assert reader.format("kafka").options.call_args.kwargs["minPartitions"] == 200


def test_job_arguments_pass_through_jdbc_driver_and_extra_options():
    session = Mock()
    server_config = {
        "host": "db.example",
        "user": "u",
        "password": "p",
        "driver": "a.B",
        "useSSL": True,
    }
    load_source_catalog(session, Arguments({"catalogServer": server_config}))
    jdbc_options = session.read.format("jdbc").options.call_args.kwargs
    assert jdbc_options.items() >= {
        ("driver", "a.B"),
        ("useSSL", "true"),
        ("user", "u"),
    }
    assert jdbc_options["url"] == "jdbc:mysql://db.example:3306"
