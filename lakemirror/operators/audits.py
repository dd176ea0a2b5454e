"""Data quality checks that detect lost, redelivered or late messages from the topic alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.functions.times import arrival_ms
from lakemirror.operators.changes import (
    CHANGE_POSITION,
    EVENT_ORDER,
    ROW_KEY,
    deduplicate_changes,
    event_order,
    is_delete,
)
from lakemirror.operators.envelopes import (
    DELETE,
    INSERT,
    LOGICAL_TABLE,
    MESSAGE_POSITION,
    PHYSICAL_TABLE,
    UPDATE,
    deduplicate_messages,
)
from lakemirror.operators.history import IS_LIVE_ROW_UPDATE, with_previous_change
from lakemirror.operators.timeline import (
    Timeline,
    following,
    greatest_before,
    with_previous,
)
from lakemirror.settings import TableSettings


def find_invalid_op_sequences(changes: DataFrame) -> DataFrame:
    """Find changes whose op is invalid after the previous one. A row's first is never flagged."""
    was_deleted = F.col("previous.op") == DELETE
    op = F.col("op")
    finding = (
        F.when(~was_deleted & (op == INSERT), "insert_on_live")
        .when(was_deleted & (op == UPDATE), "update_after_delete")
        .when(was_deleted & (op == DELETE), "delete_after_delete")
    )
    return (
        with_previous_change(changes.drop("image"), "op", "ts")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .selectExpr(
            *CHANGE_POSITION, *ROW_KEY, "finding", "ts", "previous.ts AS previous_ts"
        )
    )


def find_before_image_mismatches(changes: DataFrame) -> DataFrame:
    """Find updates whose before image does not match the row's previous image.

    ``changes`` must come from ``extract_changes_with_before_images``.
    """
    mismatched_columns = """sort_array(filter(
        map_keys(old_image),
        name -> map_contains_key(previous.image, name)
            AND NOT old_image[name] <=> previous.image[name]
    )) AS col_names"""
    return (
        with_previous_change(changes.drop("old_pk"), "op", "image")
        .filter(IS_LIVE_ROW_UPDATE)
        .selectExpr(*CHANGE_POSITION, *ROW_KEY, "ts", mismatched_columns)
        .filter("size(col_names) > 0")
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the offset ranges missing between consecutive messages of each topic partition."""
    received = deduplicate_messages(messages.select(*MESSAGE_POSITION, "msg_time"))
    lagged = with_previous(
        received,
        ["msg_partition"],
        ["msg_offset"],
        ["msg_offset", "msg_time"],
        MESSAGE_POSITION,
    )
    return lagged.filter("msg_offset - 1 > previous.msg_offset").selectExpr(
        "msg_partition",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - previous.msg_offset AS missing",
        "previous.msg_time AS time_before",
        "msg_time AS time_after",
    )


def summarize_late_changes(changes: DataFrame) -> DataFrame:
    """Summarize, per table, the errors that applying changes in arrival order would cause.

    ``changes`` must include ``msg_time``. A change counts as ``overtaken`` if a newer change to the
    same row arrived strictly before it. An overtaken insert or update counts as ``would_revive`` if
    the newest of those was a delete. Ties in arrival time are broken by event order, so changes
    that arrive together are never out of order.
    """
    arrivals = deduplicate_changes(changes.drop("image")).selectExpr(
        "*", "unix_micros(msg_time) AS arrived"
    )
    newest_received = greatest_before(F.struct(event_order().alias("place"), "op"))
    is_out_of_order = F.col("ahead.place") > event_order()
    would_revive = is_out_of_order & ~is_delete() & (F.col("ahead.op") == DELETE)
    return (
        Timeline.of(arrivals, ROW_KEY, ["arrived", *EVENT_ORDER])
        .scan(ahead=newest_received)
        .groupBy(*LOGICAL_TABLE)
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(is_out_of_order).alias("overtaken"),
            F.count_if(would_revive).alias("would_revive"),
            F.max(arrival_ms() - F.col("ts")).alias("max_lag_ms"),
        )
    )


def extract_ddl_events(envelopes: DataFrame) -> DataFrame:
    """Return each DDL message with the timestamp of its physical table's next data message."""
    ddl_struct = f"struct({', '.join(MESSAGE_POSITION)}, tb, dt, op AS ddl_kind, statement AS ddl_text)"
    # A message can be both data and DDL. Data events get a null position, so they sort first on ties.
    event_array = (
        f"IF(is_data, array(NULL), array()) || IF(is_ddl, array({ddl_struct}), array())"
    )
    events = (
        envelopes.selectExpr(*PHYSICAL_TABLE, "ts", f"explode({event_array}) AS ddl")
        .select(*PHYSICAL_TABLE, "ts", "ddl.*")
        .distinct()
    )
    return (
        Timeline.of(events, PHYSICAL_TABLE, ["ts", *MESSAGE_POSITION])
        .scan(next_data_ts=following(F.expr("IF(msg_offset IS NULL, ts, NULL)")))
        .filter("msg_offset IS NOT NULL")
        .select(
            *MESSAGE_POSITION,
            *PHYSICAL_TABLE,
            "tb",
            "dt",
            "ts",
            "ddl_kind",
            "ddl_text",
            F.when(F.col("ts").isNotNull(), F.col("next_data_ts")).alias(
                "next_data_ts"
            ),
        )
    )


def check_key_settings(data_messages: DataFrame, tables: TableSettings) -> DataFrame:
    """Compare each table's configured primary key with every key declared in its messages.

    A misconfigured key either quarantines all rows or, worse, merges distinct rows.
    """
    verdict = """
        CASE WHEN size(source_key) = 0 THEN 'none_declared'
             WHEN array_join(source_key, ',') = key_column THEN 'agrees'
             WHEN size(source_key) > 1 THEN 'several_columns'
             ELSE 'differs' END"""
    key_exprs = {
        "key_column": tables.key_column(),
        "keyed": F.filter("images", tables.has_key),
    }
    messages = data_messages.withColumns(key_exprs).selectExpr(
        *MESSAGE_POSITION,
        *LOGICAL_TABLE,
        "key_column",
        "coalesce(key_names, array()) AS source_key",
        "size(images) AS images",
        "size(images) - size(keyed) AS keyless_images",
    )
    return (
        deduplicate_messages(messages)
        .groupBy(*LOGICAL_TABLE, "key_column", "source_key")
        .agg(*(F.sum(name).alias(name) for name in ("images", "keyless_images")))
        .withColumn("verdict", F.expr(verdict))
    )


def summarize_cross_partition_keys(changes: DataFrame) -> DataFrame:
    """Count, per table, the row keys whose changes span multiple topic partitions.

    Offsets only define an order within a partition. A key counts toward ``undecided_keys`` if its
    latest event time occurs in multiple partitions, because the source and the lake may then hold
    different images.
    """
    return (
        changes.groupBy(*ROW_KEY, "msg_partition")
        .agg(F.max("ts").alias("ts"))
        .groupBy(*ROW_KEY, "ts")
        .count()
        .groupBy(*ROW_KEY)
        .agg(
            F.sum("count").alias("partitions"),
            F.max_by("count", "ts").alias("at_latest"),
        )
        .groupBy(*LOGICAL_TABLE)
        .agg(
            F.expr("count(1) AS row_keys"),
            F.expr("count_if(partitions > 1) AS spread_keys"),
            F.expr("count_if(at_latest > 1) AS undecided_keys"),
        )
    )
