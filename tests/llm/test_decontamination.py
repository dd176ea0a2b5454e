"""Tests for winnowing and its detection guarantee, checked against brute-force search."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lakemirror.frames import create_local_df
from lakemirror.llm.decontamination import benchmark_overlap, winnow
from lakemirror.llm.joins import BROADCAST_BYTES_CONF
from tests.llm.support import collect_sorted_by_id, documents, words
from tests.support.compare import get_physical_plan, collect_sorted_rows


def benchmark(spark, items):
    return create_local_df(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )


def test_winnowing_selects_leftmost_min_hash_per_window(spark):
    words_df = create_local_df(
        spark, [(random.Random(0).choices("abc", k=300),)], "words array<string>"
    )
    bigram_hash_expr = (
        "transform(sequence(0, 298), at -> xxhash64(words[at], words[at + 1]))"
    )
    (hashes,) = words_df.select(F.expr(bigram_hash_expr)).first()
    expected = {
        min((value, pos) for pos, value in list(enumerate(hashes))[start : start + 6])
        for start in range(294)
    }
    assert collect_sorted_rows(
        winnow(words_df, 2, 6), "fingerprint", "place"
    ) == sorted(expected)


def test_detects_ten_word_overlap_at_any_offset_but_not_nine(spark):
    item = words(0, 30)
    offsets = [*range(21), *range(240, 261)]
    texts = [
        " ".join(words(1, offset) + item[offset % 20 :][:size])
        for size in (10, 9)
        for offset in offsets
    ]
    overlap_df = benchmark_overlap(documents(spark, texts), benchmark(spark, [item]))
    expected_spans = [[{"start": offset, "end": offset + 10}] for offset in offsets]
    assert collect_sorted_by_id(overlap_df, "spans") == expected_spans + [[]] * len(
        offsets
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(overlap_df))


@pytest.mark.parametrize(
    ("lengths", "broadcast_bytes"),
    [((10, 14, 25), 0), ((7, 9, 12), 1 << 20), ((1, 3, 4, 5, 8, 11), 0)],
)
def test_overlaps_match_brute_force_search(spark, configure, lengths, broadcast_bytes):
    configure(BROADCAST_BYTES_CONF, broadcast_bytes)
    rng = random.Random(len(lengths))
    items = [rng.choices("ab", k=size) if size > 1 else ["z"] for size in lengths * 2]
    texts = [rng.choices("abz", [20, 20, 1], k=rng.randint(0, 60)) for _ in range(80)]
    expected = []
    for doc_id, text in enumerate(texts):
        hits = {
            (str(item_id), pos)
            for item_id, item in enumerate(items)
            for window in (
                item[offset : offset + 10] for offset in range(max(len(item) - 9, 1))
            )
            for start in range(len(text))
            if text[start : start + len(window)] == window
            for pos in range(start, start + len(window))
        }
        expected.append(
            (
                doc_id,
                len({pos for _, pos in hits}),
                sorted({item_id for item_id, _ in hits}),
            )
        )
    overlap_df = benchmark_overlap(
        documents(spark, map(" ".join, texts)), benchmark(spark, items)
    )
    assert any(n_hit for _, n_hit, _ in expected)
    assert collect_sorted_rows(overlap_df, "doc_id", "n_hit", "item_ids") == expected
