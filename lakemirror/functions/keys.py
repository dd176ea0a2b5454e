"""Encode and decode single-column and composite primary keys as strings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A table's key column name, or the column names of a composite key.
Key = str | Sequence[str]


def key_of(key: Key, get_column: Callable[[str], Column]) -> Column:
    """Build a row's ``pk``, which is null if any key column is null.

    A list of columns is encoded as in ``encode_key``, but without higher-order functions, which
    Spark's code generation does not support.
    """
    if isinstance(key, str):
        return get_column(key)
    if not key:
        return F.lit(None).cast("string")
    values = [get_column(name) for name in key]
    json_key = F.to_json(F.array(*values))
    if len(values) == 1:
        return F.when(values[0].startswith("["), json_key).otherwise(values[0])
    return F.when(reduce(and_, map(F.isnotnull, values)), json_key)


def encode_key(values: Column) -> Column:
    """Encode key values as a JSON array. A single value stays as is unless it starts with ``[``."""
    first_value = F.get(values, 0)
    is_plain = (F.size(values) == 1) & ~first_value.startswith("[")
    is_complete = first_value.isNotNull() & F.forall(values, F.isnotnull)
    return F.when(is_plain, first_value).when(is_complete, F.to_json(values))


def key_values(pk_col: str = "pk") -> Column:
    """Decode a key into its array of values. This is the inverse of ``encode_key``."""
    decoded = F.when(
        F.col(pk_col).startswith("["), F.from_json(pk_col, "array<string>")
    )
    return decoded.otherwise(F.array(pk_col)).alias("key_values")
