"""Score document quality by the share of text that a line labeller classifies as content.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate from its
own features and its neighbours, so a short line counts as content within prose but as boilerplate
within a menu. Evaluation takes a single pass with no shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.llm.arrays import from_list_array, to_list_array
from lakemirror.llm.crf import ChainCrf
from lakemirror.llm.line_features import PRIOR_WEIGHTS, LineBatch
from lakemirror.llm.tasks import per_text

UNTRAINED_LABELLER = ChainCrf(np.array(list(PRIOR_WEIGHTS.values())), np.eye(2))

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Lines per training sequence, and maximum lines in each run concatenated to build one.
_SEQUENCE_LINES, _RUN_LINES = 24, 6

_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>"
)


def fit_line_labeller(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 30_000,
) -> ChainCrf:
    """Train the line labeller from ``labels``, which has ``doc_id`` and ``quality`` (1 or 0).

    Lines inherit their document's label. Runs of lines from different documents are concatenated
    into sequences so that the model also sees transitions between content and boilerplate. The
    training set is sampled by hash and capped at ``max_documents`` ids and ``max_lines`` lines.

    Null labels and ids with conflicting labels are ignored. Returns ``UNTRAINED_LABELLER`` unless
    the sample contains both classes.
    """
    is_good = F.col("quality").cast("int") > 0
    doc_labels_df = labels.groupBy("doc_id").agg(
        F.min(is_good).alias("good"), (F.min(is_good) == F.max(is_good)).alias("agreed")
    )
    sampled_labels_df = (
        doc_labels_df.filter("agreed")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    runs = per_text(labelled_df, _extract_feature_runs, "runs array<array<double>>")[
        "runs"
    ]
    sample = (
        labelled_df.select("doc_id", "good", F.posexplode(runs).alias("run_no", "run"))
        .orderBy(F.xxhash64("doc_id", "run_no", "run"))
        .limit(max_lines // _RUN_LINES)
        .toArrow()
    )
    if len(sample["good"].unique()) < 2:
        return UNTRAINED_LABELLER

    values, bounds = from_list_array(sample["run"])
    is_content = np.repeat(
        sample["good"].to_numpy(), np.diff(bounds) // len(PRIOR_WEIGHTS)
    )
    shape = -(-len(is_content) // _SEQUENCE_LINES), _SEQUENCE_LINES
    features = np.resize(values, (*shape, len(PRIOR_WEIGHTS)))
    return UNTRAINED_LABELLER.fitted(features, np.resize(is_content, shape))


def evaluate_quality(
    documents: DataFrame, labeller: ChainCrf, min_content_share: float = 0.5
) -> DataFrame:
    """Return each document's quality metrics, labels for its non-blank lines, and ``kept`` flag.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``,
    ``n_dup_lines`` the lines that duplicate an earlier one, and ``n_repeat_words`` the words in
    repeated trigrams. ``base_failed`` is true if there are fewer than 50 words or more than half
    are repeated. ``kept`` is true if ``base_failed`` is false and ``content_share``, measured in
    characters, is at least ``min_content_share``.

    A null or blank text has all-zero metrics and is not kept. Each row is evaluated independently
    on its full text, so duplicate rows and null ids need no special handling.
    """
    result = _quality_result_column(documents, labeller, min_content_share)
    return documents.select("doc_id", result.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    documents: DataFrame, labeller: ChainCrf, min_content_share: float = 0.5
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all columns unchanged."""
    return documents.filter(
        _quality_result_column(documents, labeller, min_content_share)["kept"]
    )


def _quality_result_column(
    documents: DataFrame, labeller: ChainCrf, min_content_share: float
) -> Column:
    return per_text(
        documents,
        partial(_evaluate_batch, labeller, min_content_share),
        _QUALITY_RESULT_SCHEMA,
    )


def _evaluate_batch(
    labeller: ChainCrf, min_content_share: float, texts: pa.Array
) -> dict:
    lines = LineBatch.of(texts)
    counts = {name: lines.per_text(values) for name, values in lines.counts.items()}
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | too_repetitive
    is_content = labeller.decode(lines.features, lines.bounds)
    content_chars = lines.per_text(lines.counts["word_chars"] * is_content)
    content_share = content_chars / np.maximum(counts["word_chars"], 1)
    return {
        **counts,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "line_is_content": to_list_array(is_content, lines.bounds),
    }


def _extract_feature_runs(texts: pa.Array) -> dict:
    """Return each text's line features, split into runs of at most ``_RUN_LINES`` lines."""
    lines = LineBatch.of(texts)
    line_numbers = np.arange(lines.bounds[-1]) - np.repeat(
        lines.bounds[:-1], np.diff(lines.bounds)
    )
    run_bounds = np.append(
        np.flatnonzero(line_numbers % _RUN_LINES == 0), len(line_numbers)
    )
    runs = to_list_array(lines.features.ravel(), run_bounds * len(PRIOR_WEIGHTS))
    return {"runs": to_list_array(runs, np.searchsorted(run_bounds, lines.bounds))}
