"""Group near-duplicates: min-max hashing finds candidates, and exact Jaccard similarity verifies them.

No step materializes all pairs in an LSH bucket, yet no match within a bucket is missed:

1. Documents with identical shingle sets are collapsed into one vertex.
2. Each bucket member is compared with the bucket's pivot. The connected components of those links
   resolve nearly all buckets, regardless of the size of a near-duplicate cluster.
3. In buckets that still span several components, members outside the pivot's component are
   compared with all members, in bounded-size tiles that return only a spanning forest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.llm.arrays import sizes_to_bounds, from_list_array, factorize, row_sums
from lakemirror.llm.components import connected_components
from lakemirror.llm.joins import (
    row_key,
    bloom_prefilter,
    with_group_aggregates,
    anti_join_documents,
)
from lakemirror.llm.minmax_hashing import (
    SHINGLES_SCHEMA,
    SIGNATURE_SCHEMA,
    MinMaxHasher,
)
from lakemirror.llm.tasks import per_text
from lakemirror.salting import join_salted, salt_bitmask_agg
from lakemirror.scratch import materialize, materialize_with_count

# Approximate number of shingles on each side (probe and target) of a tile.
TILE_SHINGLES_CONF = "spark.lakemirror.llm.tileShingles"
DEFAULT_TILE_SHINGLES = 500_000


def near_duplicate_groups(
    documents: DataFrame, hasher: MinMaxHasher = MinMaxHasher(), min_percent: int = 80
) -> DataFrame:
    """Link documents with Jaccard similarity of at least ``min_percent`` and label the components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component)
    and ``kept`` (whether that is the document's own id). Texts with no words, including nulls, are
    never linked. Links depend only on the text, so duplicate rows get the same result. A row with a
    null id can connect two other rows but never supplies the component id, so it is kept only if all
    ids in its component are null.
    """
    return _assign_duplicate_groups(documents, hasher, min_percent).selectExpr(
        "row.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "leader.doc_id <=> row.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, hasher: MinMaxHasher = MinMaxHasher(), min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Exactly one row is kept, even if that id or the entire row is duplicated.
    """
    row_counts = (
        _assign_duplicate_groups(documents, hasher, min_percent)
        .groupBy("row", "leader")
        .count()
    )
    return anti_join_documents(
        documents, row_counts.filter("row != leader OR count > 1"), "row = leader"
    )


def _assign_duplicate_groups(
    documents: DataFrame, hasher: MinMaxHasher, min_percent: int
) -> DataFrame:
    """Return each ``row`` key, its ``n_shingles`` and its component's canonical key (``leader``)."""
    signature = per_text(documents, hasher.signatures, SIGNATURE_SCHEMA)
    signatures = documents.select(row_key().alias("row"), signature.alias("signature"))
    signatures = materialize(signatures.select("row", "signature.*"))
    vertices = _build_vertices(signatures)

    components = _find_components(documents, vertices, hasher, min_percent)
    labeled = with_group_aggregates(
        _with_component(vertices.select("vertex", "digest", "first_row"), components),
        ["component"],
        "vertex",
        _min_row_key("first_row").alias("leader"),
    )
    leader_lookup = vertices.select("digest", "salts").join(
        labeled.select("digest", "leader"), "digest"
    )
    joined = join_salted(
        signatures.drop("buckets"), leader_lookup, ["digest"], "row", "left"
    )
    return joined.select(
        "row", "n_shingles", F.coalesce("leader", "row").alias("leader")
    )


def _min_row_key(key_col: str) -> Column:
    """Return the minimum row key in a group, ordering null ids last."""
    return F.min(F.struct(F.isnull(f"{key_col}.doc_id"), key_col))[key_col]


def _build_vertices(signatures: DataFrame) -> DataFrame:
    """Return one vertex per distinct shingle set, materialized so that the vertex ids are stable."""
    grouped = signatures.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    distinct_sets = grouped.agg(
        _min_row_key("row").alias("first_row"),
        F.first("buckets").alias("buckets"),
        salt_bitmask_agg("row"),
    )
    return materialize(
        distinct_sets.withColumn("vertex", F.monotonically_increasing_id())
    )


def _find_components(
    documents: DataFrame, vertices: DataFrame, hasher: MinMaxHasher, min_percent: int
) -> DataFrame:
    members = with_group_aggregates(
        vertices.select("vertex", F.explode("buckets").alias("bucket")),
        ["bucket"],
        "vertex",
        F.min("vertex").alias("pivot"),
        F.count("*").alias("size"),
        having="size > 1",
    )
    members = materialize(members.filter(F.col("vertex") != F.col("pivot")))
    shingle_sets = _load_candidate_shingles(documents, vertices, members, hasher)
    components = connected_components(
        _find_pivot_links(members, shingle_sets, min_percent)
    )

    unresolved, count = materialize_with_count(
        _find_unresolved_members(members, components)
    )
    if not count:
        return components
    links, count = materialize_with_count(
        _find_tile_links(unresolved, shingle_sets, min_percent)
    )
    return connected_components(components.unionByName(links)) if count else components


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "vertex", "left")
    return joined.withColumn("component", F.coalesce("component", "vertex"))


def _meets_jaccard_threshold(overlap, size, other_size, min_percent: int):
    """Check the Jaccard threshold from set sizes. Accepts Spark columns or NumPy arrays."""
    return 100 * overlap >= min_percent * (size + other_size - overlap)


def _load_candidate_shingles(
    documents: DataFrame, vertices: DataFrame, members: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Compute the full shingle sets of vertices that share a bucket. Other texts are not shuffled."""
    candidate_ids = members.select(
        F.explode(F.array("vertex", "pivot")).alias("vertex")
    ).distinct()
    vertex_rows = vertices.select(
        "vertex", "n_shingles", F.col("first_row").alias("row")
    )
    candidates = materialize(vertex_rows.join(candidate_ids, "vertex"))
    texts = bloom_prefilter(
        documents.select(row_key().alias("row"), "text"), candidates, "row"
    )
    texts = texts.dropDuplicates(["row"]).join(candidates, "row")
    shingles = per_text(texts, hasher.shingles, SHINGLES_SCHEMA)["shingles"]
    return materialize(texts.select("vertex", "n_shingles", shingles.alias("shingles")))


def _find_pivot_links(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    pairs = members.select("vertex", "pivot").distinct()
    pivots = pairs.groupBy("pivot").agg(salt_bitmask_agg("vertex"))
    pivots = pivots.join(
        shingle_sets.toDF("pivot", "pivot_size", "pivot_shingles"), "pivot"
    )
    joined = join_salted(
        pairs.join(shingle_sets, "vertex"), pivots, ["pivot"], "vertex"
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    is_match = _meets_jaccard_threshold(
        overlap, F.col("n_shingles"), F.col("pivot_size"), min_percent
    )
    return joined.filter(is_match).select("vertex", "pivot")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still have uncompared vertices in different components.

    Buckets whose pivots share a component are merged into one ``pool``, so a large near-duplicate
    cluster is listed once rather than once per band.
    """
    unresolved = with_group_aggregates(
        _with_component(members.filter("size > 2"), components),
        ["bucket"],
        "vertex",
        (F.min("component") != F.max("component")).alias("spans_components"),
        having="spans_components",
    )
    pivots = (
        members.groupBy("pivot").agg(salt_bitmask_agg("vertex")).toDF("vertex", "salts")
    )
    pools = _with_component(pivots, components).toDF("pivot", "salts", "pool")
    pooled = join_salted(unresolved, pools, ["pivot"], "vertex")
    return pooled.select("pool", "vertex", "component").distinct()


def _find_tile_links(
    unresolved: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Link components by comparing members outside the pivot's component with their whole pool."""
    tile_size = int(
        shingle_sets.sparkSession.conf.get(
            TILE_SHINGLES_CONF, str(DEFAULT_TILE_SHINGLES)
        )
    )
    with_sizes = unresolved.join(shingle_sets.select("vertex", "n_shingles"), "vertex")
    blocked, n_oversized = materialize_with_count(
        _with_block_counts(with_sizes, tile_size), "count_if(probe_blocks > 1)"
    )
    if n_oversized:
        unmatchable = _find_unmatchable_members(
            blocked.filter("probe_blocks > 1"), shingle_sets, min_percent
        )
        remaining = blocked.select(*with_sizes.columns).join(
            unmatchable, ["pool", "vertex"], "left_anti"
        )
        blocked = _with_block_counts(materialize(remaining), tile_size)

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vertex"), F.col(count_col))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def assign_tiles(
        df: DataFrame, is_probe: bool, probe_block: Column, target_block: Column
    ) -> DataFrame:
        block_cols = probe_block.alias("probe_block"), target_block.alias(
            "target_block"
        )
        probe_flag = F.lit(is_probe).alias("is_probe")
        return df.select("pool", "vertex", "component", probe_flag, *block_cols)

    probe_members = blocked.filter("component != pool")
    probes = assign_tiles(
        probe_members,
        True,
        assign_block("probe_blocks"),
        explode_blocks("target_blocks"),
    )
    targets = assign_tiles(
        blocked, False, explode_blocks("probe_blocks"), assign_block("target_blocks")
    )
    tiles = probes.unionByName(targets).join(
        shingle_sets.select("vertex", "shingles"), "vertex"
    )
    return tiles.groupBy("pool", "probe_block", "target_block").applyInArrow(
        lambda tile: _find_spanning_links(tile, min_percent),
        "vertex long, component long",
    )


def _with_block_counts(members: DataFrame, tile_size: int) -> DataFrame:
    """Add each pool's block counts for probes (outside the pivot's component) and targets (all)."""
    probe_size = F.when(F.col("component") != F.col("pool"), F.col("n_shingles"))
    return with_group_aggregates(
        members,
        ["pool"],
        "vertex",
        F.ceil(F.sum(probe_size) / tile_size).alias("probe_blocks"),
        F.ceil(F.sum("n_shingles") / tile_size).alias("target_blocks"),
        having="probe_blocks > 0",
    )


def _find_unmatchable_members(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the members that have too many unique shingles to match anything in their pool.

    Unrelated documents that quote the same passage can skew a bucket. This finds them in linear time.
    """
    shingles = members.select("pool", "vertex").join(shingle_sets, "vertex")
    shingles = shingles.select("pool", "vertex", F.explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("pool", "shingle").agg(
        F.min("vertex").alias("vertex"), F.count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("pool", "vertex")
        .agg(F.count("*").alias("own"))
    )
    with_sizes = unique_counts.join(
        shingle_sets.select("vertex", "n_shingles"), "vertex"
    )
    unmatchable = with_sizes.filter(
        f"100 * (n_shingles - own) < {min_percent} * n_shingles"
    )
    return unmatchable.select("pool", "vertex")


def _find_spanning_links(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare a tile's probes with its targets and return only the links that merge two components."""
    shingles, bounds = from_list_array(tile["shingles"])
    shingles = factorize(shingles)
    sizes = np.diff(bounds)
    is_probe = tile["is_probe"].to_numpy()
    components = tile["component"].to_numpy().copy()

    # Only shingles shared by multiple components can contribute to a new link.
    shingle_components = np.repeat(components, sizes)
    reference_component = np.empty(shingles.max() + 1, np.int64)
    reference_component[shingles] = shingle_components
    is_shared = np.zeros(len(reference_component), bool)
    is_shared[shingles[shingle_components != reference_component[shingles]]] = True
    is_candidate = 100 * row_sums(is_shared[shingles], bounds) >= min_percent * sizes

    is_target = is_candidate & ~is_probe
    target_shingles = shingles[np.repeat(is_target, sizes)]
    target_sizes = sizes[is_target]
    target_bounds = sizes_to_bounds(target_sizes)
    links = []
    for probe in np.flatnonzero(is_candidate & is_probe):
        in_probe = np.zeros(len(is_shared), bool)
        in_probe[shingles[bounds[probe] : bounds[probe + 1]]] = True
        overlap = row_sums(in_probe[target_shingles], target_bounds)
        matched = components[is_target][
            _meets_jaccard_threshold(overlap, sizes[probe], target_sizes, min_percent)
        ]
        to_merge = np.setdiff1d(matched, components[probe])
        links += [(components[probe], other) for other in to_merge]
        components[np.isin(components, to_merge)] = components[probe]
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"vertex": endpoints[:, 0], "component": endpoints[:, 1]})
