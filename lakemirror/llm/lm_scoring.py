"""Train a GRU language model on a full corpus and use it to score whole documents.

A text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The
network predicts a shortlist of the most frequent words, plus one token for all other words, whose
probability is split among them by their smoothed corpus counts. Every text therefore has a properly
normalized probability.

All training texts are counted and trained on. In each of a few rounds, every task trains on its own
partition starting from the current weights, and the results are averaged. Word counts stay in a
table. Only the counts of the most frequent words, which would be hot join keys, are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from lakemirror.llm.arrays import sizes_to_bounds, row_sums, to_list_array
from lakemirror.llm.gru import END, Gru
from lakemirror.llm.tasks import (
    per_text,
    distribute_library,
    iter_text_batches,
    sanitize_utf8,
)
from lakemirror.llm.words import TokenizedTexts
from lakemirror.scratch import materialize

SMOOTHING = 0.1
# Token ids, in order: EOS, one id for all words outside the shortlist, then the shortlist words.
OTHER_WORD, FIRST_WORD = END + 1, END + 2

_SLICE_BYTES = 4 << 20
_MAX_WORD_LENGTH = 64
_MAX_COUNTS_PER_TASK = 500_000
_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training schedule.

    The network predicts ``shortlist`` words in about ``classes`` classes, and backpropagation is
    truncated at ``steps`` tokens. ``periods`` is the number of training rounds. Each text is used in
    one round, or in several if the corpus has fewer than ``least_tokens`` tokens. The counts of the
    ``common_words`` most frequent words are broadcast.
    """

    hidden: int = 24
    shortlist: int = 8_000
    classes: int = 64
    steps: int = 24
    periods: int = 4
    rate: float = 0.03
    least_tokens: int = 2_000_000
    common_words: int = 200_000


@dataclass(frozen=True)
class Scorer:
    """State broadcast to tasks: the network, and the common words and counts, most frequent first."""

    network: Gru
    words: pa.Array
    counts: np.ndarray

    @property
    def shortlist(self) -> int:
        return self.network.size - FIRST_WORD

    def tokens(self, texts: pa.Array) -> np.ndarray:
        words = _tokenize(texts)
        return self._tokens(words, self._ranks(words))

    def score(self, texts: pa.Array) -> dict:
        """Return each text's partial scores and its rare words, whose counts are not broadcast."""
        words = _tokenize(texts)
        ranks = self._ranks(words)
        token_bounds = sizes_to_bounds(words.counts + 1)
        log_likelihoods = self.network.log_likelihoods(
            self._tokens(words, ranks), token_bounds
        )
        log_counts = np.append(np.log10(self.counts + SMOOTHING), 0)[ranks]
        is_other = ranks >= self.shortlist
        is_rare = ranks == len(self.words)
        rare_words = words.vocabulary.take(words.codes[is_rare])
        return {
            "n_words": words.counts,
            "n_other": row_sums(is_other, words.bounds),
            "network_score": log_likelihoods / math.log(10),
            "log_counts": row_sums(log_counts, words.bounds),
            "other_log_counts": row_sums(log_counts * is_other, words.bounds),
            "rare_words": to_list_array(
                rare_words, sizes_to_bounds(row_sums(is_rare, words.bounds))
            ),
        }

    def _ranks(self, words: TokenizedTexts) -> np.ndarray:
        ranks = pc.index_in(words.vocabulary, self.words).fill_null(len(self.words))
        return ranks.to_numpy()[words.codes]

    def _tokens(self, words: TokenizedTexts, ranks: np.ndarray) -> np.ndarray:
        tokens = np.where(ranks < self.shortlist, ranks + FIRST_WORD, OTHER_WORD)
        return np.insert(tokens.astype(np.int64), words.bounds[1:], END)


@dataclass(frozen=True)
class RecurrentLm:
    """A trained model. ``counts`` holds each ``word`` in the training texts and its count ``n``."""

    scorer: Scorer
    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @property
    def other_mass(self) -> float:
        """The total smoothed count of all words outside the shortlist, plus one unseen word."""
        shortlist_counts = self.scorer.counts[: self.scorer.shortlist]
        n_other_words = self.n_distinct - bool(self.n_texts) - len(shortlist_counts) + 1
        return (
            self.n_tokens
            - self.n_texts
            - int(shortlist_counts.sum())
            + SMOOTHING * n_other_words
        )


def fit_recurrent_lm(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> RecurrentLm:
    """Count words and train on every ``text``. A null text is just EOS, and the input may be empty.

    The weights depend slightly on how the input is partitioned. The counts do not.
    """
    distribute_library(documents.sparkSession)
    text = sanitize_utf8().alias("text")
    partial_counts = documents.select(text).mapInArrow(
        _count_words, "word string, n long"
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    bins = count_histogram(counts)
    top_words = select_top_k_candidates(counts, bins, config.common_words).orderBy(
        F.desc("n"), "word"
    )
    top_words = top_words.limit(config.common_words).toArrow()

    n_texts, n_tokens, n_distinct = (
        sum(row[column] for row in bins)
        for column in ("n_texts", "n_tokens", "n_distinct")
    )
    words = top_words["word"].combine_chunks()
    word_counts = top_words["n"].to_numpy()
    shortlist_counts = word_counts[: config.shortlist]
    token_counts = np.append(
        [n_texts, n_tokens - n_texts - shortlist_counts.sum()], shortlist_counts
    )
    network = Gru.initial(token_counts + SMOOTHING, config.hidden, config.classes)
    training_scorer = Scorer(
        network, words.take(np.arange(len(shortlist_counts))), shortlist_counts
    )
    n_epochs = math.ceil(config.least_tokens / max(n_tokens, 1)) or 1
    for round_idx in range(config.periods):
        shard = (
            F.pmod(F.xxhash64("text"), config.periods) + round_idx
        ) % config.periods
        round_texts = documents.filter(shard < n_epochs).select(text)
        learning_rate = config.rate * (1 - round_idx / config.periods)
        training_scorer = _train_round(
            training_scorer, round_texts, learning_rate, config.steps
        )
    scorer = Scorer(training_scorer.network, words, word_counts)
    return RecurrentLm(scorer, counts, n_texts, n_tokens, n_distinct)


def count_histogram(counts: DataFrame) -> list[Row]:
    """Collect totals per log-scale count bin, highest first. Returns at most about 1,000 rows."""
    bins = counts.groupBy(F.floor(F.log2("n") * _BINS_PER_DOUBLING)).agg(
        F.min("n").alias("least"),
        F.expr("sum(if(word = '', n, 0))").alias("n_texts"),
        F.sum("n").alias("n_tokens"),
        F.count("*").alias("n_distinct"),
    )
    return sorted(bins.collect(), key=lambda row: -row.least)


def select_top_k_candidates(counts: DataFrame, bins: list[Row], k: int) -> DataFrame:
    """Filter to the bins containing the ``k`` most frequent words, to keep the top-k input small."""
    words = counts.filter("word != ''")
    n_candidates = 0
    for row in bins:
        n_candidates += row.n_distinct - bool(row.n_texts)
        if n_candidates >= k:
            return words.filter(F.col("n") >= row.least)
    return words


def score_documents(documents: DataFrame, model: RecurrentLm) -> DataFrame:
    """Return the model's log10 probability of each document's full text as ``score``.

    Also returns ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the log10
    probability under an add-0.1 smoothed unigram model) and the per-token ``perplexity``. A null or
    blank text is just EOS. Duplicate rows and rows with null ids each produce an output row.
    """
    scorer_bc = documents.sparkSession.sparkContext.broadcast(model.scorer)
    schema = (
        "n_words long, n_other long, network_score double, log_counts double,"
        " other_log_counts double, rare_words array<string>"
    )
    # A batch takes as many steps as its longest text, so group texts by length.
    batch_options = {"slice_bytes": _SLICE_BYTES, "by_length": True}
    partial_scores = per_text(
        documents, lambda texts: scorer_bc.value.score(texts), schema, **batch_options
    )
    scored = documents.select("doc_id", partial_scores.alias("known")).select(
        "doc_id", "known.*"
    )
    scored = scored.withColumn("n_rare", F.size("rare_words"))
    scored = materialize(scored.withColumn("row_no", F.monotonically_increasing_id()))

    # Rare words are first scored as unseen; the join adds a correction for their actual counts.
    rare_counts = scored.select("row_no", F.explode("rare_words").alias("word")).join(
        model.counts, "word"
    )
    corrections = rare_counts.groupBy("row_no").agg(
        F.count("*").alias("n_seen"),
        F.sum(F.log10(F.col("n") / SMOOTHING + 1)).alias("gain"),
    )
    joined = (
        scored.drop("rare_words")
        .join(corrections, "row_no", "left")
        .fillna(0, ["n_seen", "gain"])
    )
    rare_log_counts = F.col("n_rare") * math.log10(SMOOTHING) + F.col("gain")

    n_tokens = F.col("n_words") + 1
    all_log_counts = (
        F.col("log_counts") + rare_log_counts + math.log10(model.n_texts + SMOOTHING)
    )
    total_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
    other_log_counts = F.col("other_log_counts") + rare_log_counts
    other_log_prob = other_log_counts - F.col("n_other") * math.log10(model.other_mass)
    score = F.col("network_score") + other_log_prob
    return joined.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.expr("n_words - n_rare + n_seen") + int(model.n_texts > 0)).alias("n_known"),
        (all_log_counts - n_tokens * math.log10(total_mass)).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased words, replacing very long words with a hash to bound table sizes."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(words.vocabulary), _MAX_WORD_LENGTH)
    if not (long_words := words.vocabulary.filter(is_long).to_pylist()):
        return words
    digests = pa.array(
        [f" {xxh3_128_hexdigest(w.encode())}" for w in long_words],
        words.vocabulary.type,
    )
    return replace(
        words, vocabulary=pc.replace_with_mask(words.vocabulary, is_long, digests)
    )


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        texts
        for batch in batches
        for texts in iter_text_batches(batch["text"], _SLICE_BYTES)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's word counts, pre-aggregated in a bounded buffer. EOS is counted as ''."""
    buffer = []
    for texts in _iter_text_slices(batches):
        words = _tokenize(texts)
        vocabulary = pa.concat_arrays(
            [words.vocabulary, pa.array([""], words.vocabulary.type)]
        )
        counts = np.append(np.bincount(words.codes), len(texts))
        buffer.append(pa.table({"word": vocabulary, "n": counts}))
        if sum(map(len, buffer)) > _MAX_COUNTS_PER_TASK:
            yield from _sum_counts(buffer)
            buffer = []
    if buffer:
        yield from _sum_counts(buffer)


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    sums = (
        pa.concat_tables(counts)
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.rename_columns({"n_sum": "n"}).to_batches()


def _train_round(
    scorer: Scorer, texts: DataFrame, learning_rate: float, bptt_steps: int
) -> Scorer:
    """Train on each partition, then average the weights in chunks, weighted by token count."""
    scorer_bc = texts.sparkSession.sparkContext.broadcast(scorer)
    n_chunks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_streams = map(scorer_bc.value.tokens, _iter_text_slices(batches))
        network, n_tokens = scorer_bc.value.network.trained(
            token_streams, learning_rate, bptt_steps
        )
        if n_tokens:
            chunks = enumerate(np.array_split(network.weights, n_chunks))
            rows = [
                {"part": i, "seen": n_tokens, "weights": chunk.tobytes()}
                for i, chunk in chunks
            ]
            yield pa.RecordBatch.from_pylist(rows)

    trained = texts.mapInArrow(train_partition, "part long, seen long, weights binary")
    chunks = (
        trained.groupBy("part")
        .applyInArrow(_average_weights, "part long, weights binary")
        .collect()
    )
    scorer_bc.unpersist()
    if not chunks:
        return scorer
    weights = np.frombuffer(
        b"".join(weights for _, weights in sorted(chunks)), np.float32
    )
    return replace(scorer, network=replace(scorer.network, weights=weights))


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum, n_tokens = 0.0, 0
    for row in (row for batch in batches for row in batch.to_pylist()):
        weighted_sum += (
            np.frombuffer(row["weights"], np.float32).astype(np.float64) * row["seen"]
        )
        n_tokens += row["seen"]
    mean = (weighted_sum / n_tokens).astype(np.float32)
    yield pa.record_batch({"part": [row["part"]], "weights": [mean.tobytes()]})
