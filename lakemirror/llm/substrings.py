"""Remove long duplicate substrings from a corpus, using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block. The blocks form an index that is probed with every n-gram of the block length, so a
duplicated window always matches a block in its other occurrence. Matches are extended word by word
in both directions to a full window. Extensions that occur more than once are duplicates, and
overlapping duplicates merge into maximal spans. Extensions are matched by digest rather than
pairwise, so the cost is linear in the number of copies.

Documents are hash-partitioned into shards of a few megabytes, and hashes into buckets. Each shard
sends each bucket one packet (a row holding its distinct hashes, at four bytes per probe) and gets
back the hashes that recur. This limits skew: even a very common passage reaches its bucket only
once per shard. The shard and bucket counts scale with the corpus, and the texts are shuffled once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemirror.llm.arrays import (
    sizes_to_bounds,
    coverage_mask,
    from_list_array,
    is_in,
    row_sums,
    to_list_array,
)
from lakemirror.llm.tasks import ROW_OVERHEAD_BYTES, distribute_library, sanitize_utf8
from lakemirror.llm.words import (
    TokenizedTexts,
    compute_rolling_hashes,
    get_window_starts,
)

SHARDS_PER_BUCKET = 4

# Probe layout: a 30-bit hash tag, scoped to its bucket, followed by two flag bits.
_TAG_BITS = 30
_IS_BLOCK, _TWICE = 2, 1

_PROBES_SCHEMA = "shard long, bucket long, probes array<int>"
_EXTENSIONS_SCHEMA = "shard long, bucket long, digests array<long>, checks array<int>"
_REPLIES_SCHEMA = "shard long, found array<long>"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeats(
    documents: DataFrame, window: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every span of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document, and duplicates are detected
    on the original input. Words are split on ASCII whitespace and compared without normalisation,
    using a digest of more than 95 bits per window.

    Returns ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words``,
    ``n_removed`` and the maximal removed ``spans`` (``start`` and exclusive ``end`` word offsets).
    A null text is treated as empty. Duplicate rows count as copies of each other. Every input row
    produces an output row, including duplicates and rows with a null id. No words are removed from
    texts shorter than the window.
    """
    spark = documents.sparkSession
    distribute_library(spark)
    texts_df = documents.select(
        "doc_id", F.coalesce(sanitize_utf8(), F.lit("")).alias("text")
    )
    total_bytes = (
        texts_df.agg(
            F.sum(F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil(total_bytes / shard_bytes))
    search = _ShardRepeatSearch(
        window, buckets=max(parallelism, num_shards // SHARDS_PER_BUCKET)
    )

    shard_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards))
    shards = texts_df.withColumn("shard", shard_id).groupBy("shard")
    probes_df = shards.applyInArrow(lambda rows: search.probe(rows), _PROBES_SCHEMA)
    matches_df = probes_df.groupBy("bucket").applyInArrow(
        _find_probe_matches, _REPLIES_SCHEMA
    )
    extensions_df = shards.cogroup(matches_df.groupBy("shard")).applyInArrow(
        lambda rows, matches: search.extend(rows, matches), _EXTENSIONS_SCHEMA
    )
    duplicates_df = extensions_df.groupBy("bucket").applyInArrow(
        _find_duplicate_extensions, _REPLIES_SCHEMA
    )
    return shards.cogroup(duplicates_df.groupBy("shard")).applyInArrow(
        lambda rows, duplicates: search.remove(rows, duplicates),
        f"doc_id {texts_df.schema[0].dataType.simpleString()}, {_RESULT_SCHEMA}",
    )


@dataclass(frozen=True)
class _ShardRepeatSearch:
    """The three passes over a shard: probe, extend and remove. None depends on row order."""

    window: int
    buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probe(self, shard: pa.Table) -> pa.Table:
        """Return the shard's distinct rolling hashes by bucket, with block hashes flagged."""
        words = _tokenize_shard(shard)
        starts, keys = self._rolling_keys(words, words.hashes())
        positions = starts - np.repeat(words.bounds[:-1], words.counts)[starts]
        flagged_keys = np.sort(keys << 2 | (positions % self.block == 0) * _IS_BLOCK)
        probes = _deduplicate_probes(flagged_keys)
        return _pack_by_bucket(
            shard, probes >> _TAG_BITS + 2, probes=probes.astype(np.int32)
        )

    def extend(self, shard: pa.Table, matches: pa.Table) -> pa.Table:
        """Return the digests of the distinct windows containing a probe match, by bucket."""
        words = _tokenize_shard(shard)
        hashes = words.hashes()
        starts, keys = self._rolling_keys(words, hashes)
        match_starts = starts[is_in(keys, from_list_array(matches["found"])[0])]
        max_extension = self.window - self.block
        starts = get_window_starts(words.bounds, self.window)
        starts = starts[
            coverage_mask(match_starts - max_extension, max_extension + 1, len(words))[
                starts
            ]
        ]

        digests, first_indices, counts = np.unique(
            self._digests(hashes)[starts], return_index=True, return_counts=True
        )
        secondary_digests = self._digests(words.hashes(seed=1))[starts[first_indices]]
        buckets = (secondary_digests >> 32) % self.buckets
        checks = (secondary_digests & ~_TWICE | (counts > 1)).astype(np.int32)
        order = np.argsort(buckets)
        return _pack_by_bucket(
            shard, buckets[order], digests=digests[order], checks=checks[order]
        )

    def remove(self, shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        words = _tokenize_shard(shard)
        starts = get_window_starts(words.bounds, self.window)
        digests = self._digests(words.hashes())[starts]
        duplicate_starts = starts[
            is_in(digests, from_list_array(duplicates["found"])[0])
        ]
        is_removed = coverage_mask(duplicate_starts, self.window, len(words))
        n_removed = row_sums(is_removed, words.bounds)
        remaining_words = words.vocabulary.take(words.codes[~is_removed])
        remaining_words = to_list_array(
            remaining_words, sizes_to_bounds(words.counts - n_removed)
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "text": pc.binary_join(
                    remaining_words, pa.scalar(" ", words.vocabulary.type)
                ),
                "n_words": words.counts,
                "n_removed": n_removed,
                "spans": _mask_to_spans(is_removed, words.bounds),
            }
        )

    def _rolling_keys(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each block-length n-gram's start offset and a key packing its bucket and tag."""
        starts = get_window_starts(words.bounds, self.block)
        keys = compute_rolling_hashes(hashes, self.block)[starts] % np.uint64(
            self.buckets << _TAG_BITS
        )
        return starts, keys.view(np.int64)

    def _digests(self, hashes: np.ndarray) -> np.ndarray:
        return compute_rolling_hashes(hashes, self.window).view(np.int64)


def _tokenize_shard(shard: pa.Table) -> TokenizedTexts:
    return TokenizedTexts.of(shard["text"].combine_chunks())


def _deduplicate_probes(probes: np.ndarray) -> np.ndarray:
    """Deduplicate sorted probes by key, setting ``_TWICE`` on keys that occur more than once.

    Keeps the last probe for each key, which has the block flag if any probe with that key does.
    """
    last_indices = np.flatnonzero(np.diff(probes >> 2, append=(probes[-1:] >> 2) + 1))
    return probes[last_indices] | (np.diff(last_indices, prepend=-1) > 1)


def _pack_by_bucket(
    shard: pa.Table, buckets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group ``columns`` into lists, one row per bucket. ``buckets`` must be sorted ascending."""
    first_indices = np.flatnonzero(np.diff(buckets, prepend=-1))
    bounds = np.append(first_indices, len(buckets))
    list_columns = {
        name: to_list_array(values, bounds) for name, values in columns.items()
    }
    shard_ids = pa.repeat(shard["shard"][0], len(first_indices))
    return pa.table(
        {"shard": shard_ids, "bucket": buckets[first_indices], **list_columns}
    )


def _build_replies(
    packets: pa.Table, matches: np.ndarray, counts: np.ndarray
) -> pa.Table:
    replies = pa.table(
        {
            "shard": packets["shard"],
            "found": to_list_array(matches, sizes_to_bounds(counts)),
        }
    )
    return replies.filter(counts > 0)


def _find_probe_matches(packets: pa.Table) -> pa.Table:
    """Return each shard's probe keys that match a block and occur more than once."""
    probes, bounds = from_list_array(packets["probes"])
    probes = probes.view(np.uint32)
    unique_probes = _deduplicate_probes(np.sort(probes))
    match_flags = _IS_BLOCK | _TWICE
    is_match = is_in(
        probes >> 2, unique_probes[unique_probes & match_flags == match_flags] >> 2
    )
    keys = packets["bucket"][0].as_py() << _TAG_BITS | (probes[is_match] >> 2).astype(
        np.int64
    )
    return _build_replies(packets, keys, row_sums(is_match, bounds))


def _find_duplicate_extensions(packets: pa.Table) -> pa.Table:
    """Return each shard's extension digests that are duplicated within or across shards."""
    digests, bounds = from_list_array(packets["digests"])
    checks, _ = from_list_array(packets["checks"])
    order = np.lexsort((checks, digests))
    equals_next = (np.diff(digests[order]) == 0) & (np.diff(checks[order] >> 1) == 0)
    is_duplicate = checks & _TWICE > 0
    is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = True
    return _build_replies(
        packets, digests[is_duplicate], row_sums(is_duplicate, bounds)
    )


def _mask_to_spans(is_removed: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Return the maximal spans of removed words in each text."""
    is_boundary = np.diff(is_removed, prepend=False, append=False)
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_removed & is_boundary[:-1])
    ends = np.flatnonzero(is_removed & is_boundary[1:]) + 1
    span_bounds = np.searchsorted(starts, bounds)
    text_offsets = np.repeat(bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return to_list_array(spans, span_bounds)
