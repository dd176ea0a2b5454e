"""Tests for min-max hashing, connected components and near-duplicate grouping (against all pairs)."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakemirror.frames import create_local_df
from lakemirror.llm.components import connected_components
from lakemirror.llm.minmax_hashing import MinMaxHasher
from lakemirror.llm.near_duplicates import (
    TILE_SHINGLES_CONF,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import collect_sorted_by_id, documents
from tests.support.compare import collect_sorted_rows

UNIGRAM_HASHER = MinMaxHasher(shingle_words=1)


def reference_connected_components(num_vertices, edges):
    labels = list(range(num_vertices))
    for src, dst in edges:
        old_label, new_label = sorted((labels[src], labels[dst]), reverse=True)
        labels = [new_label if label == old_label else label for label in labels]
    return labels


def test_min_max_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    texts = pa.array(["a b c", "a b d"])
    matches = []
    for seed in range(400):
        hasher = MinMaxHasher(shingle_words=1, bands=4, seed=seed)
        shingles, offsets = hasher.shingle_sets(texts)
        min_max_hashes = hasher.extremes(shingles, offsets[:-1])
        matches.append(min_max_hashes[..., 0] == min_max_hashes[..., 1])
    matches = np.concatenate(matches)
    assert matches.mean(axis=0) == pytest.approx([0.5, 0.5], abs=0.025)
    minhash_variance = 0.5 * 0.5 / 2
    assert matches.mean(axis=1).var() < 0.8 * minhash_variance


def test_pairs_at_threshold_share_an_lsh_bucket():
    token_lists = [[f"{i}-{j}" for j in range(100)] for i in range(1000)]
    texts = pa.array(
        [
            " ".join(subset)
            for tokens in token_lists
            for subset in (tokens[:90], tokens[10:])
        ]
    )
    buckets = np.array(UNIGRAM_HASHER.signatures(texts)["buckets"].to_pylist())
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(60, 500)), (7, 7)]
    expected = [
        (vertex, label)
        for vertex, label in enumerate(reference_connected_components(501, edges))
        if vertex != label
    ]
    assert (
        collect_sorted_rows(
            connected_components(create_local_df(spark, edges, "a long, b long"))
        )
        == expected
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    ranges = [(0, 100), (0, 80), (0, 64), (200, 300), (200, 279)]
    texts = [" ".join(map(str, range(*bounds))) for bounds in ranges]
    groups_df = near_duplicate_groups(documents(spark, texts), UNIGRAM_HASHER)
    assert collect_sorted_by_id(groups_df, "component_id") == [0, 0, 0, 3, 4]


def test_keeps_one_row_per_group_with_duplicate_rows_and_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (2, "A B"),
        (None, "a b"),
        (3, "a b"),
        (3, "c"),
        (4, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "lower(text)") == [
        (2, "a b"),
        (3, "c"),
        (4, None),
    ]


@pytest.mark.parametrize("tile", [500_000, 600])
def test_large_buckets_do_not_miss_duplicate_pairs(spark, configure, tile):
    """Most texts share one passage, so a bucket's pivot is rarely a near duplicate of its members."""
    configure(TILE_SHINGLES_CONF, tile)
    rng = random.Random(0)
    passage = [f"p{j}" for j in range(30)]
    token_sets = [{*passage, *rng.sample(range(26), 9)} for _ in range(70)]
    token_sets = [
        {*passage, *(f"{i // 3}-{word}" for word in tokens - {*passage})}
        for i, tokens in enumerate(token_sets)
    ]
    token_sets += [{*passage, *(f"own{i}-{j}" for j in range(9))} for i in range(40)]
    token_sets += [
        {*(f"q{j}" for j in range(40)), *(f"{i}+{j}" for j in range(i % 12))}
        for i in range(60)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(token_sets)), 2)
        if 100 * len(token_sets[a] & token_sets[b])
        >= 80 * len(token_sets[a] | token_sets[b])
    ]
    groups_df = near_duplicate_groups(
        documents(spark, map(" ".join, token_sets)), UNIGRAM_HASHER
    )
    assert any(b < 70 for _, b in edges)
    assert collect_sorted_by_id(
        groups_df, "component_id"
    ) == reference_connected_components(len(token_sets), edges)
