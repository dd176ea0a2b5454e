"""Salted many-to-one joins that stay balanced even when one key has a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of salt buckets per key: one for each bit of a long.
NUM_SALTS = 64


def compute_salt(salt_source_col: str) -> Column:
    """Compute a row's salt by hashing ``salt_source_col``, so task retries are deterministic."""
    return F.xxhash64(salt_source_col).bitwiseAND(NUM_SALTS - 1).cast("int")


def salt_bitmask_agg(salt_source_col: str) -> Column:
    """Aggregate the salts present in a group into the bitmask that ``join_salted`` requires."""
    salt_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), compute_salt(salt_source_col)
    )
    return F.bit_or(salt_bit).alias("salts")


def join_salted(
    df: DataFrame,
    groups_df: DataFrame,
    join_keys: Sequence[str],
    salt_source_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's single row, salting to spread skewed keys across tasks.

    ``groups_df`` must include the column produced by ``salt_bitmask_agg(salt_source_col)``, so that
    each group's row is replicated only for the salts that have matching rows.
    """
    all_salts = F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.bit_get("salts", salt) == 1)
    replicated_df = groups_df.withColumn("salt", F.explode(used_salts)).drop("salts")
    salted_df = df.withColumn("salt", compute_salt(salt_source_col))
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")
