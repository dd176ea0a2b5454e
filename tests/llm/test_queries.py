"""Test the queries on sample, edge-case and empty corpora, and against their reference SQL."""

import hashlib
import html
import os
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakemirror.llm import queries, statements
from tests.llm.support import run_duckdb_query, to_row_multiset

COLUMNS = {
    "quality_rules": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean,"
    " content_share double",
    "line_templates": "doc_id bigint, text string, n_lines bigint, n_dropped bigint,"
    " dropped_lines array<int>",
    "decontamination": "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint,"
    " items_sha256 string, contaminated boolean",
    "language_id": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "lm_scoring": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
    " train_tokens bigint, base_score double, score double, perplexity double",
    "html_extraction": "page_id bigint, url string, text string, n_chars bigint",
    "substring_dedup": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "secret_scan": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint,"
    " base_sha256 string, spans string",
    "packing": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint",
    "near_dedup": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
}
STATEMENTS = {
    "quality_rules": statements.QUALITY_COUNTS_SQL,
    "decontamination": statements.BENCHMARK_OVERLAP_SQL,
    "lm_scoring": statements.UNIGRAM_SCORES_SQL,
    "substring_dedup": statements.REPEATED_SUBSTRINGS_SQL,
    "near_dedup": statements.NEAR_DUPLICATE_GROUPS_SQL,
}
WITH_NONEMPTY_CORPORA = pytest.mark.parametrize("data", ["sample", "odd"])


@pytest.fixture(scope="module")
def corpora(sample, odd_corpus, empty_corpus):
    return {"sample": sample, "odd": odd_corpus, "empty": empty_corpus}


@pytest.fixture(scope="module")
def result(spark, corpora):
    """Look up results by query and corpus. These small jobs mostly wait, so run them in parallel."""

    def run_query(name, data):
        df = getattr(queries, name)(spark, corpora[data])
        assert ", ".join(map(" ".join, df.dtypes)) == COLUMNS[name]
        return df.toArrow()

    pool = ThreadPoolExecutor(4)
    futures = {
        (name, data): pool.submit(run_query, name, data)
        for data in corpora
        for name in COLUMNS
    }
    yield lambda name, data: futures[name, data].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@WITH_NONEMPTY_CORPORA
def test_query_matches_reference_sql(result, corpora, name, data):
    expected = run_duckdb_query(corpora[data], STATEMENTS[name])
    assert to_row_multiset(
        result(name, data).select(expected.column_names)
    ) == to_row_multiset(expected)


def test_quality_predictions_match_labels(result, sample):
    labels = dict(
        to_row_multiset(
            run_duckdb_query(sample, "SELECT doc_id, quality = 1 FROM labels")
        ).keys()
    )
    rows = result("quality_rules", "sample").to_pylist()
    assert not any(row["kept"] for row in rows if row["base_failed"])
    labelled_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] == labels[row["doc_id"]] for row in labelled_rows]) > 0.95
    )


def test_identifies_language_of_held_out_documents(result, sample):
    languages = dict(
        to_row_multiset(
            run_duckdb_query(sample, "SELECT doc_id, lang FROM documents")
        ).keys()
    )
    rows = result("language_id", "sample").to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == languages[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.95


def test_neural_lm_outperforms_unigram_baseline_on_held_out_documents(result):
    held_out = [
        row for row in result("lm_scoring", "sample").to_pylist() if row["held_out"]
    ]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain / sum(row["n_tokens"] for row in held_out) > 0.05
    assert all(
        -np.inf < score < 0
        for score in result("lm_scoring", "odd")["score"].to_pylist()
    )


def test_html_extraction_returns_article_text(result, sample):
    texts = dict(
        to_row_multiset(
            result("html_extraction", "sample").select(["page_id", "text"])
        ).keys()
    )
    for page_id, page in to_row_multiset(
        run_duckdb_query(sample, "SELECT page_id, html FROM pages")
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>.*</article>", page, re.DOTALL)[0]
        )
        assert texts[page_id] == " ".join(html.unescape(article).split())


def test_null_pages_are_empty_and_long_pages_are_not_truncated(result):
    word_counts = {
        row["page_id"]: len(row["text"].split())
        for row in result("html_extraction", "odd").to_pylist()
    }
    assert (word_counts[0], word_counts[1], word_counts[3]) == (0, 0, 30_000)


@WITH_NONEMPTY_CORPORA
def test_packs_every_token_exactly_once_without_gaps(result, corpora, data):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = Counter()
    for row in run_duckdb_query(
        corpora[data], "SELECT doc_id, text FROM documents"
    ).to_pylist():
        token_ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for start in range(0, len(token_ids), 1024):
            chunk = token_ids[start : start + 1024]
            expected[
                row["doc_id"], start, len(chunk), zlib.crc32(chunk), len(token_ids)
            ] += 1
    chunks = result("packing", data)
    assert to_row_multiset(chunks.drop(["sequence_id", "offset"])) == expected

    seq_lengths = Counter()
    for chunk in chunks.sort_by("offset").to_pylist():
        assert chunk["offset"] == seq_lengths[chunk["sequence_id"]]
        seq_lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 1024
    )
    assert seq_lengths.total() > 0.97 * 1024 * len(seq_lengths)
