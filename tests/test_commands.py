"""Test the CLI and its JSON arguments. Server and topic names are placeholders."""

import json

import pytest

from lakemirror import EARLIEST, KafkaTopic, TableSettings
from lakemirror.commands.arguments import Arguments
from lakemirror.commands.sync import build_sync, parse_sync_arguments
from lakemirror.functions.times import epoch_ms
from tests.support.messages import delete, insert, update

JOB_CONFIG = {
    "name": "hot_keys_top",
    "capturePath": "unread",
    "targetPath": "unwritten",
}


def test_builds_kafka_sync_from_single_json_argument(spark, tmp_path):
    config = {
        "kafkaBootstrapServers": "broker.example:9092",
        "subscribeTopic": "changes",
        "consumerGroupId": "mirror",
        "deltaPath": str(tmp_path),
        "tablePrimerKeys": {
            "crm.member.primerKey.name": "member_no",
            "crm.member.update.strategy": "anything else",
            "crm.note.update.strategy": "Delete_Insert",
            "crm.note.primerKey.name": None,
            "crm.note.if_rowPartition": True,
            "crm.tag.if_rowPartition": "yes",
            "checkPointPath": "/progress",
            "subscribeTopic": "overruled",
        },
    }
    sync = build_sync(spark, parse_sync_arguments(json.dumps(config)))
    assert sync.topic == KafkaTopic(
        "broker.example:9092", "changes", {"groupIdPrefix": "mirror"}
    )
    assert (sync.lake.root, sync.checkpoint) == (str(tmp_path), "/progress")
    expected_settings = TableSettings(
        {"crm.member": "member_no"}, {"crm.member"}, {"crm.note"}
    )
    assert sync.options.tables == expected_settings


@pytest.mark.parametrize(
    ("value", "position"),
    [
        (None, EARLIEST),
        ("LATEST", "latest"),
        ("2024-04-01T02:00+02:00", epoch_ms("2024-04-01")),
        ({"0": 5}, {0: 5}),
        ('{"changes": {"0": 5, "1": 7}}', {0: 5, 1: 7}),
    ],
)
def test_parses_topic_positions(value, position):
    assert (
        Arguments.parse(json.dumps({"at": value})).position("at", EARLIEST) == position
    )
