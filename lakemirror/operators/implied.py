"""Derive changes the source never emits, implied by key changes, truncations and cascades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import join_null_safe
from lakemirror.operators.chains import resolve_chains
from lakemirror.operators.changes import (
    CHANGE_COLUMNS,
    CHANGE_POSITION,
    EVENT_ORDER,
    ROW_KEY,
    SHARD_KEY,
    is_delete,
    get_latest_changes,
)
from lakemirror.operators.envelopes import DELETE, MESSAGE_ORDER, TRUNCATE
from lakemirror.operators.timeline import Timeline, following


def with_key_change_deletes(changes: DataFrame) -> DataFrame:
    """Add a delete of ``old_pk`` at the position of each primary key change.

    ``changes`` must come from ``extract_changes_with_before_images``.
    """
    explode_ops = (
        f"inline(array(struct(pk, op), struct(old_pk AS pk, '{DELETE}' AS op)))"
    )
    exploded = changes.selectExpr(*SHARD_KEY, *EVENT_ORDER, "image", explode_ops)
    return exploded.filter("pk IS NOT NULL").select(*CHANGE_COLUMNS)


def resolve_key_lineage(changes: DataFrame) -> DataFrame:
    """Resolve each primary key change to its ``final_pk`` and the number of ``hops`` to reach it.

    ``changes`` must come from ``extract_changes_with_before_images``. Each key change is an edge
    from the old key to the new key. On a key's timeline, an incoming edge is linked to the next
    outgoing edge to form a chain.
    """
    key_changes = changes.filter("old_pk IS NOT NULL").selectExpr(
        *SHARD_KEY, *EVENT_ORDER, "old_pk", "pk AS new_pk"
    )
    key_events = key_changes.distinct().selectExpr(
        "*",
        f"struct({', '.join(CHANGE_POSITION)}) AS node",
        "stack(2, old_pk, false, new_pk, true) AS (pk, is_arrival)",
    )
    links = (
        Timeline.of(key_events, ROW_KEY, EVENT_ORDER)
        .scan(next=following(F.expr("IF(is_arrival, NULL, node)")))
        .filter("is_arrival")
        .selectExpr(
            "node",
            *SHARD_KEY,
            "old_pk",
            "new_pk",
            "next",
            "IF(next IS NULL, new_pk, NULL) AS outcome",
            "1L AS steps",
        )
    )
    return resolve_chains(links).selectExpr(
        "node.*", *SHARD_KEY, "old_pk", "new_pk", "outcome AS final_pk", "steps AS hops"
    )


def find_cascaded_deletes(changes: DataFrame, parent_column: str) -> DataFrame:
    """Find live rows with a deleted ancestor; ``parent_column`` references a key in the same shard."""
    latest_changes = get_latest_changes(
        changes.select(
            *ROW_KEY, "op", *EVENT_ORDER, F.col("image")[parent_column].alias("parent")
        )
    )
    links = latest_changes.select(
        F.struct(*ROW_KEY).alias("node"),
        F.when(~is_delete(), F.struct(*SHARD_KEY, F.col("parent").alias("pk"))).alias(
            "next"
        ),
        F.when(is_delete(), F.col("pk")).alias("outcome"),
        (~is_delete()).cast("bigint").alias("steps"),
    ).filter("outcome IS NOT NULL OR next.pk IS NOT NULL")
    return (
        resolve_chains(links)
        .filter("steps > 0")
        .selectExpr("node.*", "outcome AS deleted_ancestor", "steps AS depth")
    )


def get_latest_truncations(envelopes: DataFrame) -> DataFrame:
    """Return the sort key of each truncated shard's latest TRUNCATE message as ``truncation``."""
    return (
        envelopes.filter(F.col("op") == TRUNCATE)
        .dropna(subset=["db", "tb", "ts"])
        .groupBy(*SHARD_KEY)
        .agg(F.max(F.struct(*MESSAGE_ORDER)).alias("truncation"))
    )


def with_truncation_deletes(changes: DataFrame, truncations: DataFrame) -> DataFrame:
    """Add a delete, at the truncation's position, for each write before its shard's truncation."""
    order_cols = ", ".join(MESSAGE_ORDER)
    original = f"struct(op, {order_cols})"
    delete = f"struct('{DELETE}' AS op, truncation.*)"
    is_truncated = f"NOT op <=> '{DELETE}' AND struct({order_cols}) < truncation"
    explode_ops = (
        f"inline(IF({is_truncated}, array({original}, {delete}), array({original})))"
    )
    joined = join_null_safe(changes, truncations, SHARD_KEY, "left")
    return joined.selectExpr(*ROW_KEY, explode_ops, "pos", "image")
