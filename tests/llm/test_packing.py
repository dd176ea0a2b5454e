"""Tests for chunked tokenization, the least-squares packing planner and sequence round trips."""

import os
from collections import Counter
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakemirror.frames import create_local_df
from lakemirror.llm.pack_plan import enumerate_exact_fits, plan_sequences, solve_repeats
from lakemirror.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from lakemirror.llm.queries import TOKENIZER_FILE
from lakemirror.llm.token_ids import ChunkEncoder
from tests.llm.support import documents, prose
from tests.support.compare import collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aé7.,'|<😀",
    "  ",
    "\n\n",
    "'s",
    "The",
    "<|endoftext|>",
]


def get_tokenizer_path(filename=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return (
        ChunkEncoder(tokenizer_json),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    chunk_encoder, reference_encode = encoders
    ids, offsets = chunk_encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_enumerates_each_exact_fit_once(depth):
    histogram = np.arange(17) % 3
    lengths = [*np.flatnonzero(histogram)[::-1], 0]
    expected = [
        combo
        for combo in combinations_with_replacement(lengths, depth)
        if sum(combo) == 16
    ]
    assert sorted(map(tuple, enumerate_exact_fits(histogram, depth))) == sorted(
        expected
    )


@pytest.mark.parametrize("seed", range(10))
def test_repeat_counts_satisfy_kkt_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 500, 48))
    combinations = enumerate_exact_fits(histogram, 3)
    matrix = np.array([np.bincount(lengths, minlength=49) for lengths in combinations])
    repeats = solve_repeats(combinations, histogram)
    neg_gradient = matrix @ (np.linspace(0, 1, 49) * (histogram - repeats @ matrix))
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-4
        and abs(neg_gradient[repeats > 0]).max() < 1e-4
    )


def test_least_squares_finds_exact_fit_that_greedy_packing_misses():
    histogram = np.zeros(101, int)
    histogram[[40, 30]] = 10**12, 2 * 10**12
    assert plan_sequences(histogram) == [({40: 1, 30: 2}, 10**12)]


@pytest.mark.parametrize("longest", [1, 20, 256])
def test_plan_uses_every_piece_once_with_little_padding(longest):
    lengths = np.random.default_rng(0).triangular(1, 1, longest + 1, 50_000).astype(int)
    plan = plan_sequences(np.bincount(lengths, minlength=257))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert (
            repeats > 0
            and sum(length * count for length, count in pattern.items()) <= 256
        )
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(lengths.tolist())
    assert lengths.sum() > 0.99 * 256 * sum(repeats for _, repeats in plan)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [prose(seed, 3 * seed) for seed in range(25)]
    packed_df = pack_pieces(
        tokenize_and_split(
            documents(spark, texts), str(get_tokenizer_path()), 64, 50256
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    ids_by_doc = [[] for _ in texts]
    for piece in packed_df.orderBy("start").collect():
        ids_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    decoded = Tokenizer.from_file(str(get_tokenizer_path())).decode_batch(
        ids_by_doc, skip_special_tokens=False
    )
    assert decoded == [text + "<|endoftext|>" for text in texts]
    assert set(map(len, sequences.values())) == {64}


def test_duplicate_pieces_with_conflicting_columns_get_distinct_positions(spark):
    pieces_df = create_local_df(
        spark,
        [(4, "x", "y", "z")] * 1000,
        "length long, rank string, piece string, offset string",
    )
    positions = collect_sorted_rows(
        pack_pieces(pieces_df, 8), "sequence_id", "offset", "rank"
    )
    assert positions == [
        (sequence_id, offset, "x") for sequence_id in range(500) for offset in (0, 4)
    ]


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(create_local_df(spark, [(9,), (None,), (8,)], "length long"), 8)
