"""Row history: point-in-time snapshots, as-of joins, row versions and diffs between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.frames import last_per
from lakemirror.functions.images import changed_column_names, normalize_image
from lakemirror.operators.changes import (
    CHANGE_POSITION,
    EVENT_ORDER,
    ROW_KEY,
    deduplicate_changes,
    event_order,
    is_delete,
    live_rows,
)
from lakemirror.operators.envelopes import DELETE, INSERT, MESSAGE_POSITION, UPDATE
from lakemirror.operators.timeline import (
    Timeline,
    following,
    previous,
    scan_transitions,
    sum_before,
    with_previous,
)

IS_LIVE_ROW_UPDATE = f"op = '{UPDATE}' AND previous.op != '{DELETE}'"


def with_previous_change(changes: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate changes and add ``previous``, the ``columns`` of the same row's prior change."""
    return with_previous(
        deduplicate_changes(changes), ROW_KEY, EVENT_ORDER, columns, MESSAGE_POSITION
    )


def get_rows_as_of(changes: DataFrame, as_of_ms: int) -> DataFrame:
    """Return the live rows just before event time ``as_of_ms``, including late-arriving changes."""
    return live_rows(changes.filter(F.col("ts") < as_of_ms))


def join_as_of(
    events: DataFrame, foreign_key: str, changes: DataFrame, *values: Column
) -> DataFrame:
    """Add ``state``, the ``values`` of the referenced row's latest change at or before each event.

    ``events`` are deduplicated changes of one table, and their ``foreign_key`` column references
    ``pk`` in ``changes``. Both sides are unioned and sorted into one timeline per key, which avoids
    a join explosion on hot keys.
    """
    event = F.struct(*events.columns).alias("event")
    left = events.select(F.col(foreign_key).alias("pk"), *EVENT_ORDER, event)
    right = deduplicate_changes(
        changes.select("pk", *EVENT_ORDER, F.struct(*values).alias("told"))
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    order_cols = ["ts", "asks", *EVENT_ORDER[1:]]
    timeline = Timeline.of(
        combined.withColumn("asks", F.isnotnull("event")), ["pk"], order_cols
    )
    return (
        timeline.scan(state=previous(F.col("told")))
        .filter("asks")
        .select("event.*", "state")
    )


def get_first_inserts(changes: DataFrame) -> DataFrame:
    """Return the earliest INSERT for each row key that has one."""
    inserts = changes.filter(F.col("op") == INSERT)
    first_insert = F.min_by(F.struct(*inserts.drop(*ROW_KEY).columns), event_order())
    return (
        inserts.groupBy(*ROW_KEY)
        .agg(first_insert.alias("first"))
        .select(*ROW_KEY, "first.*")
    )


def row_versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: every row version, numbered per key, with its validity interval.

    A no-op change does not create a version, and a delete only closes the current one. Duplicate
    changes therefore have no effect, so the input does not need to be deduplicated.
    """
    is_noop = (F.col("previous.op") != DELETE) & (
        normalize_image("previous.image") == normalize_image("image")
    )
    transitions = scan_transitions(
        changes,
        ROW_KEY,
        EVENT_ORDER,
        columns=["op", "image"],
        sample_by=MESSAGE_POSITION,
        is_turn=is_delete() | F.isnull("previous") | ~is_noop,
        earlier_versions=sum_before(~is_delete()),
        valid_to=following(F.col("ts")),
    )
    return transitions.filter(~is_delete()).selectExpr(
        *ROW_KEY,
        "coalesce(earlier_versions, 0) + 1 AS version_no",
        "ts AS valid_from",
        "valid_to",
        "image",
    )


def compute_net_changes(changes: DataFrame, from_ms: int, until_ms: int) -> DataFrame:
    """Return one ``net_op`` for each row whose state differs between ``from_ms`` and ``until_ms``."""
    state = F.when(~is_delete(), F.col("image"))
    states = (
        changes.filter(F.col("ts") < until_ms)
        .groupBy(*ROW_KEY)
        .agg(
            F.max_by(state, F.when(F.col("ts") < from_ms, event_order())).alias(
                "before"
            ),
            F.max_by(state, event_order()).alias("after"),
        )
    )
    net_op = (
        F.when(F.isnull("before"), INSERT)
        .when(F.isnull("after"), DELETE)
        .otherwise(UPDATE)
    )
    has_changed = ~normalize_image("before").eqNullSafe(normalize_image("after"))
    return states.filter(has_changed).withColumn("net_op", net_op)


def find_changed_columns(changes: DataFrame) -> DataFrame:
    """For each update of a live row, return the columns that differ from its previous image."""
    return (
        with_previous_change(changes, "op", "image")
        .filter(IS_LIVE_ROW_UPDATE)
        .withColumn(
            "col_name", F.explode(changed_column_names("previous.image", "image"))
        )
        .selectExpr(
            *CHANGE_POSITION,
            "col_name",
            *ROW_KEY,
            "ts",
            "previous.image[col_name] AS old_value",
            "image[col_name] AS new_value",
        )
    )


def merge_partial_images(changes: DataFrame) -> DataFrame:
    """Reconstruct the live rows of a source whose updates contain only the changed columns.

    For each row, only the latest insert or delete and the latest update per column list are needed.
    This reduces even a hot key to one change per statement shape. Columns missing from the latest
    image are then filled with their most recent values.
    """
    updated_columns = F.expr(f"IF(op = '{UPDATE}', map_keys(image), NULL)").alias(
        "names"
    )
    sequenced = changes.select(
        updated_columns, *ROW_KEY, "op", event_order().alias("place"), "image"
    )
    key_window = Window.partitionBy(*reversed(ROW_KEY))
    # The latest image is not exploded by column; it passes through as one record with a null name.
    explode_entries = """inline(IF(
        place = last_place,
        array(struct(string(NULL) AS name, map_entries(image) AS entries)),
        transform(
            filter(map_entries(image), e -> NOT array_contains(last_names, e.key)),
            e -> struct(e.key AS name, array(e) AS entries))))"""
    return (
        last_per(sequenced, ["names", *ROW_KEY], F.col("place"))
        .select(
            "*",
            F.max("place").over(key_window).alias("last_place"),
            F.max_by(F.map_keys("image"), "place").over(key_window).alias("last_names"),
            F.max(F.when(F.isnull("names"), F.col("place")))
            .over(key_window)
            .alias("started_over"),
        )
        .filter(f"op != '{DELETE}' AND (place < started_over) IS NOT TRUE")
        .selectExpr(*ROW_KEY, "place", explode_entries)
        .transform(last_per, ["name", *ROW_KEY], F.col("place"))
        .groupBy(*reversed(ROW_KEY))
        .agg(F.map_from_entries(F.flatten(F.collect_list("entries"))).alias("image"))
    )
