"""Test substring deduplication against a brute-force count of word n-grams."""

import random
from collections import Counter

import pytest

from lakemirror.llm.substrings import remove_repeats
from tests.llm.support import collect_sorted_by_id, documents, words
from tests.support.compare import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(("window", "alphabet"), [(1, 3000), (2, 60), (7, 3), (12, 2)])
def test_deduplicated_text_matches_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    texts = [
        tuple(str(rng.randrange(alphabet)) for _ in range(rng.randint(0, 60)))
        for _ in range(60)
    ]
    ngram_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    expected = [
        " ".join(
            word
            for index, word in enumerate(text)
            if all(
                ngram_counts[text[start : start + window]] < 2
                for start in range(max(index - window + 1, 0), index + 1)
            )
        )
        for text in texts
    ]
    deduped_df = remove_repeats(
        documents(spark, map(" ".join, texts)), window, shard_bytes=500
    )
    assert 0 < len(" ".join(expected).split()) < sum(map(len, texts))
    assert collect_sorted_by_id(deduped_df, "text") == expected


def test_detects_window_length_duplicate_at_every_block_offset(spark):
    texts, expected = [], []
    for offset in range(20):
        for size in (35, 34):
            passage = words(1000 * size + offset, size)
            for prefix_len in (offset, 3):
                texts.append(
                    [f"lead{len(texts)}"] * prefix_len + passage + [f"tail{len(texts)}"]
                )
                expected.append(
                    [{"start": prefix_len, "end": prefix_len + 35}]
                    if size == 35
                    else []
                )
    assert (
        collect_sorted_by_id(
            remove_repeats(documents(spark, map(" ".join, texts)), 35), "spans"
        )
        == expected
    )


def test_removes_passage_shared_by_all_documents_with_single_scan(spark, tmp_path):
    passage = " ".join(words(0, 80))
    texts_df = spark.range(3000).selectExpr(
        "id AS doc_id", f"id || ' {passage} ' || -id AS text"
    )
    texts_df.write.parquet(str(tmp_path / "texts"))
    deduped_df = remove_repeats(spark.read.parquet(str(tmp_path / "texts")), 35).select(
        "n_removed"
    )
    assert collect_sorted_rows(deduped_df) == [(80,)] * 3000
    assert (
        get_physical_plan(deduped_df).partition("Initial Plan")[0].count("FileScan")
        == 1
    )
