"""Resolve chains of single-successor links by pointer jumping, in O(log n) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import union_all
from lakemirror.salting import join_salted, salt_bitmask_agg
from lakemirror.scratch import materialize_with_count


def resolve_chains(links: DataFrame) -> DataFrame:
    """Return each node with its chain's terminal ``outcome`` and the total ``steps`` to reach it.

    ``links`` has one row per ``node``. A row is either terminal, with an ``outcome``, or points to
    the ``next`` node. ``steps`` is the row's contribution to the path length; other columns are
    passed through. Chains with a dangling link or a cycle have no outcome and are dropped.

    Each iteration replaces every unresolved link with its successor's link, which doubles the
    distance covered, and rewrites only the unresolved rows.
    """
    is_resolved = F.col("outcome").isNotNull()
    resolved: list[DataFrame] = []
    while True:
        links, newly_resolved_count = materialize_with_count(
            links.hint("rebalance"), "count(outcome)"
        )
        resolved.append(links.filter(is_resolved))
        unresolved = links.filter(~is_resolved)
        # An unfinished chain with a terminal node resolves at least one node per iteration, so it
        # is safe to stop once an iteration resolves none.
        if not newly_resolved_count:
            return union_all(resolved).drop("next")
        links = jump_pointers(unresolved, union_all([*resolved[:-1], links]))


def jump_pointers(unresolved_links: DataFrame, links: DataFrame) -> DataFrame:
    """Extend each of ``unresolved_links`` with its successor's row in ``links``.

    Chains can merge, so any number of links may point to one node. The join is salted to handle
    this skew.
    """
    passthrough_cols = [
        name
        for name in unresolved_links.columns
        if name not in ("next", "outcome", "steps")
    ]
    successors = links.select(
        F.col("node").alias("next"),
        F.struct("next", "outcome", "steps").alias("successor"),
    )
    successors_with_salts = (
        unresolved_links.groupBy("next")
        .agg(salt_bitmask_agg("node"))
        .join(successors, "next")
    )
    return join_salted(
        unresolved_links, successors_with_salts, ["next"], "node"
    ).select(
        *passthrough_cols,
        "successor.next",
        "successor.outcome",
        (F.col("steps") + F.col("successor.steps")).alias("steps"),
    )
