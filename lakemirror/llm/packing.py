"""Pack documents into fixed-length training sequences with little padding or fragmentation.

Documents are split only when they exceed the context window. A packing plan is computed from the
histogram of piece lengths (one row per length) using non-negative least squares. Each piece is then
assigned to a sequence based on its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemirror.frames import create_local_df, quoted
from lakemirror.llm.arrays import sizes_to_bounds, item_row_indices
from lakemirror.llm.pack_plan import Pattern, plan_sequences
from lakemirror.llm.tasks import distribute_library, iter_text_batches, sanitize_utf8
from lakemirror.llm.token_ids import ID_TYPE, ChunkEncoder, encoder_for
from lakemirror.scratch import materialize

_PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long"
_SLOTS_SCHEMA = (
    "length long, first_rank long, end_rank long, per_sequence long, first_sequence long,"
    " first_offset long"
)


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``window`` tokens.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``ids``
    (little-endian uint32 token ids) and ``doc_tokens``. A null or empty text yields only
    ``end_id``. Duplicate rows and rows with a null id are tokenized like any other.
    """
    spark = documents.sparkSession
    distribute_library(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_text_batches(batch["text"]):
                yield _cut(
                    encoder_for(tokenizer_json.value), doc_ids, texts, window, end_id
                )
                doc_ids = doc_ids[len(texts) :]

    texts_df = documents.select("doc_id", sanitize_utf8().alias("text"))
    return texts_df.mapInArrow(
        tokenize_partition,
        f"doc_id {texts_df.schema[0].dataType.simpleString()}, {_PIECE_SCHEMA}",
    )


def pack_pieces(pieces: DataFrame, window: int, depth: int = 3) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    Each piece must have a ``length`` from 1 to ``window``. Existing ``sequence_id`` and ``offset``
    columns are replaced; other columns pass through. The least-squares plan combines up to
    ``depth`` lengths per sequence, and pieces left over after rounding are packed greedily with no
    depth limit. Pieces of equal length are ordered by a hash of their columns, so the result is
    independent of input order. Duplicate rows each get their own slot.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = np.zeros(window + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, window), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {window}")
        histogram[length] = count
    slots_df = create_local_df(
        spark, _iter_slots(plan_sequences(histogram, depth)), _SLOTS_SCHEMA
    )

    joined_df = _rank_within_length(pieces).join(F.broadcast(slots_df), "length")
    return joined_df.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``window`` and the piece ``lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, window * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _cut(
    encoder: ChunkEncoder, doc_ids: pa.Array, texts: pa.Array, window: int, end_id: int
) -> pa.RecordBatch:
    ids, bounds = encoder.encode(texts)
    ids = np.insert(ids, bounds[1:], end_id).astype(ID_TYPE)
    token_counts = np.diff(bounds).astype(np.int64) + 1
    piece_bounds = sizes_to_bounds(-(-token_counts // window))
    doc_indices = item_row_indices(piece_bounds)
    starts = (np.arange(len(doc_indices)) - piece_bounds[doc_indices]) * window
    lengths = np.minimum(token_counts[doc_indices] - starts, window)
    piece_bytes = [
        ids[end - size : end].tobytes() for end, size in zip(lengths.cumsum(), lengths)
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": pa.array(piece_bytes, pa.binary()),
            "doc_tokens": token_counts[doc_indices],
        }
    )


def _iter_slots(plan: list[tuple[Pattern, int]]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and their placement for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in pattern.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from zero, using hash buckets to rank them in parallel."""
    num_buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashable_cols = [
        quoted(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    hashed_df = pieces.select(
        F.struct(*map(quoted, pieces.columns)).alias("piece"),
        "length",
        F.xxhash64(*hashable_cols).alias("draw"),
    ).withColumn("slice", F.pmod("draw", F.lit(num_buckets)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    counts_df = hashed_df.groupBy("length", "slice").count()
    offsets_df = counts_df.select(
        "length", "slice", (running_total - F.col("count")).alias("slice_start")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("draw")
    )
    return hashed_df.join(offsets_df, ["length", "slice"]).select(
        "piece", "length", (F.col("slice_start") + row_number - 1).alias("rank")
    )
