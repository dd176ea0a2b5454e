"""Completeness checks for the topic and consistency checks between table copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemirror.operators import audits, reconcile
from lakemirror.operators.changes import live_rows, read_changes_with_before_images
from lakemirror.operators.envelopes import data_messages, parse_envelopes
from lakemirror.plans.common import STOCK_KEY, read_all_changes, read_stock_changes
from lakemirror.sources.capture import Capture


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid operation sequences on a row, which indicate lost or resent messages."""
    return audits.find_invalid_op_sequences(read_all_changes(spark, data_dir))


def before_image_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missed changes by comparing each update's before image to the row's previous image."""
    capture = Capture(spark, data_dir)
    changes = read_changes_with_before_images(
        capture.messages(), capture.table_settings()
    )
    return audits.find_before_image_mismatches(changes)


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of topic offsets that were never received."""
    return audits.find_offset_gaps(Capture(spark, data_dir).topic.read(spark))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per table the late changes that would corrupt data if applied in arrival order."""
    return audits.summarize_late_changes(read_all_changes(spark, data_dir, "msg_time"))


def ddl_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the DDL statements that the sync skips, each with the time of the next row change."""
    return audits.extract_ddl_events(
        parse_envelopes(Capture(spark, data_dir).messages())
    )


def cross_shard_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys live in multiple database or table shards, e.g. after an incomplete migration."""
    return reconcile.find_cross_shard_duplicates(read_all_changes(spark, data_dir))


def shadow_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table with the shadow table that will replace it, ahead of a cutover."""
    return reconcile.compare_with_shadow(
        read_all_changes(spark, data_dir, "source_table")
    )


def source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the synced stock rows against a source dump, as of the time each row was dumped."""
    capture = Capture(spark, data_dir)
    return reconcile.compare_with_dump(
        read_stock_changes(capture), capture.stock_dump(), STOCK_KEY, "dumped_at"
    )


def shard_checksums(
    spark: SparkSession, data_dir: str, bucket_digits: int = 1
) -> DataFrame:
    """Compute checksums of each shard's live rows, to compare with the source without a dump."""
    return reconcile.compute_checksums(
        live_rows(read_all_changes(spark, data_dir)), bucket_digits
    )


def key_setting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's configured key column matches the source's declared primary key."""
    capture = Capture(spark, data_dir)
    envelopes = data_messages(capture.messages(), images=True)
    return audits.check_key_settings(envelopes, capture.table_settings())


def key_partition_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize per table the keys that span topic partitions and so have no ordering guarantee."""
    return audits.summarize_cross_partition_keys(read_all_changes(spark, data_dir))
