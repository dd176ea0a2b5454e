"""Ingestion jobs that parse raw messages into routed, keyed row changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemirror.functions.images import row_text
from lakemirror.functions.times import epoch_ms
from lakemirror.lake import journals
from lakemirror.operators.changes import (
    CHANGE_POSITION,
    ROW_KEY,
    SHARD_KEY,
    deduplicate_changes,
    get_last_image_per_message,
    get_latest_changes,
    explode_row_images,
)
from lakemirror.operators.envelopes import (
    LOGICAL_TABLE,
    MESSAGE_POSITION,
    PHYSICAL_TABLE,
    data_messages,
    deduplicate_messages,
    parse_envelopes,
)
from lakemirror.operators.traffic import compute_replay_ranges
from lakemirror.plans.common import read_all_changes, new_lake
from lakemirror.scratch import generate_unique_path
from lakemirror.sources.archive import ArchiveTopic, write_archive
from lakemirror.sources.capture import Capture
from lakemirror.streaming.sync import ChangeLog


def envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header of every message, valid or malformed, by partition and offset."""
    headers = parse_envelopes(
        Capture(spark, data_dir).messages(), dictionaries=True
    ).selectExpr(
        *MESSAGE_POSITION,
        "parsed",
        *PHYSICAL_TABLE,
        "msg_type",
        "ts",
        "array_size(images) AS image_count",
        "array_size(json_object_keys(mysql_types)) AS column_count",
    )
    return deduplicate_messages(headers)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that a sync cannot process and return them with the rejection reason."""
    lake = new_lake(spark)
    envelopes = parse_envelopes(Capture(spark, data_dir).messages())
    snapshot = lake.commit([journals.quarantine_messages(lake.snapshot(), envelopes)])
    rejected = snapshot.table(journals.REJECTED_MESSAGES_TABLE).read()
    return rejected.selectExpr(
        *MESSAGE_POSITION,
        "reason",
        "member_name",
        "octet_length(payload) AS payload_bytes",
    )


def dml_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return insert, update and delete messages, excluding DDL, queries and invalid messages."""
    dml = parse_envelopes(Capture(spark, data_dir).messages()).filter("is_dml")
    return deduplicate_messages(
        dml.select(*MESSAGE_POSITION, "op", *PHYSICAL_TABLE, "ts")
    )


def row_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode messages into one row per row image, keyed or not, with the message header."""
    images = explode_row_images(
        parse_envelopes(Capture(spark, data_dir).messages(), images=True)
    )
    return deduplicate_changes(
        images.select(*CHANGE_POSITION, *PHYSICAL_TABLE, "op", "ts", row_text())
    )


def shard_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each physical table to its logical table and shard, with message and image counts."""
    routed = data_messages(Capture(spark, data_dir).messages()).selectExpr(
        *MESSAGE_POSITION, *PHYSICAL_TABLE, "tb", "dt", "size(images) AS images"
    )
    return (
        deduplicate_messages(routed)
        .groupBy(*PHYSICAL_TABLE, "tb", "dt")
        .agg(F.count(F.lit(1)).alias("messages"), F.sum("images").alias("images"))
    )


def table_settings_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the key column, update strategy and key-range flag for each table in the topic."""
    capture = Capture(spark, data_dir)
    settings = capture.table_settings()
    tables = data_messages(capture.messages()).select(*LOGICAL_TABLE).distinct()
    return tables.select(
        *LOGICAL_TABLE,
        settings.key_column().alias("key_column"),
        settings.strategy().alias("strategy"),
        settings.has_key_ranges().alias("key_ranges"),
    )


def change_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every change to a change log partitioned by table and day, and read it back."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    change_log = ChangeLog(capture.table_settings())
    snapshot = lake.commit(
        change_log.update(lake.snapshot(), capture.topic.read(spark))
    )
    return change_log.read(snapshot).select(
        *CHANGE_POSITION, *ROW_KEY, "op", "ts", row_text()
    )


def keyless_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine row images with a missing primary key so that they are not dropped or merged."""
    capture = Capture(spark, data_dir)
    lake = new_lake(spark)
    envelopes = parse_envelopes(capture.messages(), images=True)
    edit = journals.quarantine_keyless(
        lake.snapshot(), envelopes, capture.table_settings()
    )
    images = lake.commit([edit]).table(journals.KEYLESS_IMAGES_TABLE).read()
    return images.select(
        *CHANGE_POSITION, *LOGICAL_TABLE, "key_column", "reason", row_text()
    )


def envelope_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate row images within each message, keeping the last image per key."""
    return get_last_image_per_message(read_all_changes(spark, data_dir)).select(
        *MESSAGE_POSITION, "pk", *SHARD_KEY, "op", "pos", "images", row_text()
    )


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change per key, including deletes, ready to merge into any target."""
    latest = get_latest_changes(read_all_changes(spark, data_dir))
    return latest.select(*ROW_KEY, "op", "ts", *CHANGE_POSITION, row_text())


def message_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as JSON Lines, replay it into a change log, and summarize the changes."""
    capture = Capture(spark, data_dir)
    archive_path = generate_unique_path(spark, "archive")
    write_archive(capture.topic.read(spark), archive_path)
    replayed = ChangeLog(capture.table_settings()).catch_up(
        ArchiveTopic(archive_path), new_lake(spark)
    )
    return replayed.groupBy(journals.ARRIVAL_DATE, *LOGICAL_TABLE, "op").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def replay_start_offsets(
    spark: SparkSession, data_dir: str, since: str = "2024-04-01"
) -> DataFrame:
    """Return the offset ranges a backfill must read to cover all changes at or after ``since``."""
    return compute_replay_ranges(
        data_messages(Capture(spark, data_dir).messages()), epoch_ms(since)
    )
