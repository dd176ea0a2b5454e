"""Joins that tolerate skew (e.g. one key with a third of the rows) and shuffle little text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import quoted
from lakemirror.salting import join_salted, compute_salt, salt_bitmask_agg
from lakemirror.scratch import materialize, materialize_with_count

# Maximum size of the Bloom filter bitmap in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 21

# Lookup tables up to this measured size are broadcast; larger ones are replicated once per salt.
BROADCAST_BYTES_CONF = "spark.lakemirror.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
NUM_LOOKUP_SALTS = 16


def row_key() -> Column:
    """Return a key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct(
        "doc_id", F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    )


def keyed(documents: DataFrame) -> DataFrame:
    """Return each ``row`` key with its ``document``, nested in a struct to avoid name collisions."""
    document_struct = F.struct(*map(quoted, documents.columns))
    return documents.select(row_key().alias("row"), document_struct.alias("document"))


def with_group_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    salt_by: str,
    *values: Column,
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    Rows in groups that fail the ``having`` condition are dropped.
    """
    aggregates = (
        rows.groupBy(*key).agg(*values, salt_bitmask_agg(salt_by)).filter(having)
    )
    return join_salted(rows, aggregates, key, salt_by)


def join_lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join with a lookup table that is much smaller than the corpus but may exceed memory."""
    broadcast_threshold = int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )
    columns = ", ".join(map(quoted, table.columns))
    table, size_bytes = materialize_with_count(
        table, f"sum(octet_length(to_json(struct({columns}))))"
    )
    if size_bytes <= broadcast_threshold:
        return rows.join(F.broadcast(table), list(key))
    replicated = table.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_LOOKUP_SALTS - 1)))
    )
    salted = rows.withColumn("salt", compute_salt(salt_by) % NUM_LOOKUP_SALTS)
    return salted.join(replicated, [*key, "salt"]).drop("salt")


def bloom_prefilter(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in ``filter_keys``, without shuffling ``rows``.

    There are no false negatives, and rows with equal keys are kept or dropped together. The Bloom
    filter has a fixed maximum size, so the false positive rate rises as it fills up.
    """
    return _with_bloom_flag(rows, filter_keys, key).filter("passes").drop("passes")


def anti_join_documents(
    documents: DataFrame, excluded: DataFrame, keep_one_if: str = "false"
) -> DataFrame:
    """Drop documents whose key is a ``row`` of ``excluded``, shuffling only Bloom filter matches.

    For each excluded key that meets the ``keep_one_if`` condition, one document is retained.
    """
    excluded = materialize(excluded.selectExpr("row", f"{keep_one_if} AS one_stays"))
    flagged = _with_bloom_flag(keyed(documents), excluded, "row")
    false_positives = flagged.filter("passes").join(excluded, "row", "left_anti")
    unmatched = (
        flagged.filter("NOT passes").unionByName(false_positives).select("document.*")
    )
    if (dedup_keys := excluded.filter("one_stays")).isEmpty():
        return unmatched
    deduplicated = (
        bloom_prefilter(keyed(documents), dedup_keys, "row")
        .dropDuplicates(["row"])
        .join(dedup_keys, "row")
    )
    return unmatched.union(deduplicated.select("document.*"))


def _with_bloom_flag(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    word_index = F.expr(f"shiftright(xxhash64({key}), 6) & {SIEVE_WORDS - 1}")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = filter_keys.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    joined = rows.withColumn("sieve_word", word_index).join(
        F.broadcast(bitmap), "sieve_word", "left"
    )
    might_contain = F.coalesce("sieve_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.select(*rows.columns, might_contain.alias("passes"))
