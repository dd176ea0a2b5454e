"""Detect benchmark contamination in a corpus using winnowing.

Word k-grams are hashed on both sides, and the minimum of every ``w`` consecutive hashes is kept as
a fingerprint. Any shared span of ``w + k - 1`` words then shares a fingerprint, although only about
``2 / (w + 1)`` of the k-grams are kept. The two sides are joined on fingerprint, and each hit is
extended to the surrounding benchmark windows and verified word for word, so the result is exact.

Only built-in DataFrame functions are used, and only the few words around each hit are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import union_all
from lakemirror.llm.joins import (
    join_lookup,
    row_key,
    bloom_prefilter,
    anti_join_documents,
)
from lakemirror.scratch import materialize

# Split texts into overlapping chunks so that fingerprint rows never carry a full long document.
_CHUNK_WORDS = 256

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def benchmark_overlap(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    gram_size: int = 5,
) -> DataFrame:
    """Find each document's words that match ``window`` consecutive words of a benchmark item.

    ``benchmark_df`` has ``item_id`` and ``text``. Items shorter than ``window`` must match in full.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    ``gram_size`` is the length of the hashed k-grams and does not affect the result.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the maximal ``spans`` of matched words (``start``
    and exclusive ``end``, as word offsets) and the distinct ``item_ids``, sorted as strings. Null
    and empty texts have no words on either side. Items with a null id still match but are omitted
    from ``item_ids``, and duplicate items count once. Duplicate documents and documents with null
    ids each produce their own output row.
    """
    counts_df = documents_df.select(
        row_key().alias("row"), F.size(_words()).cast("long").alias("n_words")
    )
    overlaps_df = _find_overlaps(documents_df, benchmark_df, window, gram_size)
    return counts_df.join(overlaps_df, "row", "left").select(
        "row.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    gram_size: int = 5,
) -> DataFrame:
    """Drop documents with any ``benchmark_overlap`` match, preserving all input columns."""
    return anti_join_documents(
        documents_df, _find_overlaps(documents_df, benchmark_df, window, gram_size)
    )


def winnow(df: DataFrame, gram_size: int, grams_per_window: int) -> DataFrame:
    """Return one row per ``fingerprint`` of the ``words`` array, with its position in ``place``.

    Ties go to the leftmost hash. ``slide`` is the index of the first window that selected it.
    """
    words = F.col("words")
    hashes = F.transform(
        _index_range(F.size(words) - gram_size + 1),
        lambda pos: F.xxhash64(*(words[pos + i] for i in range(gram_size))),
    )
    windows_df = df.withColumn("hashes", hashes).withColumn(
        "slide", F.explode(_index_range(F.size("hashes") - grams_per_window + 1))
    )
    start = F.col("slide")
    evicted, *window_hashes = (
        F.get("hashes", start + i) for i in range(-1, grams_per_window)
    )
    if grams_per_window > 1:
        # The fingerprint changes when the previous minimum is evicted or a smaller hash enters.
        overlap_min = _least(window_hashes[:-1])
        windows_df = windows_df.filter(
            (start == 0) | (evicted <= overlap_min) | (window_hashes[-1] < overlap_min)
        )
    fingerprints_df = windows_df.withColumn("fingerprint", _least(window_hashes))
    offsets = (
        F.when(value == F.col("fingerprint"), i)
        for i, value in enumerate(window_hashes)
    )
    return fingerprints_df.withColumn("place", start + F.coalesce(*offsets)).drop(
        "hashes"
    )


def _words() -> Column:
    normalized = F.translate(
        F.coalesce(F.col("text").cast("string"), F.lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _least(values: list[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _plan_winnowing_schemes(lengths: Iterable[int], gram_size: int) -> dict[int, int]:
    """Map each k to the widest winnowing window guaranteed to detect spans of these lengths."""
    descending = sorted(lengths, reverse=True)
    return {
        min(length, gram_size): max(length - gram_size, 0) + 1 for length in descending
    }


def _build_benchmark_windows(benchmark_df: DataFrame, window: int) -> DataFrame:
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), _words().alias("words")
    )
    n_words = F.size("words")
    starts = _index_range(F.greatest(n_words - window + 1, F.least(n_words, F.lit(1))))
    windows_df = items_df.withColumn("start", F.explode(starts)).select(
        "item_id",
        F.array_join(F.slice("words", F.col("start") + 1, window), " ").alias(
            "passage"
        ),
        F.least(n_words, F.lit(window)).alias("length"),
    )
    return windows_df.distinct()


def _build_anchors(
    windows_df: DataFrame, schemes: dict[int, int], gram_size: int
) -> DataFrame:
    """For each fingerprint, collect its offset in, and the length of, each window it anchors."""
    passages_df = windows_df.select("length", F.split("passage", " ").alias("words"))
    anchor_dfs = [
        winnow(
            passages_df.filter(F.least("length", F.lit(gram_size)) == k), k, width
        ).filter("slide = 0")
        for k, width in schemes.items()
    ]
    extents = F.collect_set(F.struct(F.col("place").alias("lead"), "length"))
    return union_all(anchor_dfs).groupBy("fingerprint").agg(extents.alias("reaches"))


def _chunk_documents(documents_df: DataFrame, window: int) -> DataFrame:
    """Split ``words`` into chunks at offset ``origin``, overlapping so every window fits in one."""
    words_df = documents_df.select(row_key().alias("row"), _words().alias("words"))
    chunk_starts = F.explode(F.sequence(F.lit(0), F.size("words"), F.lit(_CHUNK_WORDS)))
    chunk = F.slice("words", F.col("origin") + 1, _CHUNK_WORDS + window - 1)
    return words_df.withColumn("origin", chunk_starts).withColumn("words", chunk)


def _extend_hits(
    documents_df: DataFrame, anchors_df: DataFrame, schemes: dict[int, int], window: int
) -> DataFrame:
    """Extend each document's fingerprint hits into candidate passages with their start offsets."""
    max_lead = max(schemes.values()) - 1
    context_start = F.greatest(F.col("place") - max_lead, F.lit(0))
    prefiltered_dfs = [
        bloom_prefilter(
            winnow(_chunk_documents(documents_df, window), k, width),
            anchors_df,
            "fingerprint",
        ).select(
            "row",
            "fingerprint",
            (F.col("origin") + F.col("place")).alias("place"),
            (F.col("origin") + context_start).alias("context_start"),
            F.slice("words", context_start + 1, window + max_lead).alias("context"),
        )
        for k, width in schemes.items()
    ]
    # Materialize first: fused with the steps below, the per-word loop is too large to JIT-compile.
    hits_df = join_lookup(
        materialize(union_all(prefiltered_dfs)), anchors_df, ["fingerprint"], "row"
    )
    start = F.col("place") - F.col("lead")
    passage = F.slice("context", start - F.col("context_start") + 1, F.col("length"))
    return (
        hits_df.select("*", F.inline("reaches"))
        .filter(start >= F.col("context_start"))
        .groupBy("row", F.concat_ws(" ", passage).alias("passage"), "length")
        .agg(F.collect_set(start).alias("starts"))
    )


def _find_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int, gram_size: int
) -> DataFrame:
    """Return the matched word count, spans and item ids for each contaminated ``row``."""
    windows_df = materialize(_build_benchmark_windows(benchmark_df, window))
    lengths = [length for (length,) in windows_df.select("length").distinct().collect()]
    schemes = _plan_winnowing_schemes(lengths or [window], gram_size)
    anchors_df = materialize(_build_anchors(windows_df, schemes, gram_size))
    candidates_df = _extend_hits(documents_df, anchors_df, schemes, window)
    matches_df = join_lookup(candidates_df, windows_df, ["passage", "length"], "row")

    positions = F.transform(
        "starts", lambda start: F.sequence(start, start + F.col("length") - 1)
    )
    per_row_df = matches_df.groupBy("row").agg(
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_set(F.flatten(positions))))
        ).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    next_positions = F.transform("hit", lambda pos: pos + 1)
    spans = F.arrays_zip(
        F.array_except("hit", next_positions).alias("start"),
        F.array_except(next_positions, "hit").alias("end"),
    )
    return per_row_df.select(
        "row", F.size("hit").alias("n_hit"), spans.alias("spans"), "item_ids"
    )
