"""Column expressions for row images, which map column names to string values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_text(image_col: str = "image") -> Column:
    """Format the non-null values as ``name=value`` pairs, sorted by name and joined by ``|``.

    Nothing is escaped, so this is for display only. Use ``normalize_image`` to compare images.
    """
    pairs_sql = (
        f"transform(sort_array(map_entries({image_col})), e -> e.key || '=' || e.value)"
    )
    return F.expr(f"array_join({pairs_sql}, '|')").alias("row_text")


def normalize_image(image_col: str = "image") -> Column:
    """Return a canonical form that is equal if and only if the images' non-null values match."""
    return F.expr(
        f"sort_array(filter(map_entries({image_col}), e -> e.value IS NOT NULL))"
    )


def changed_column_names(before_col: str, after_col: str) -> Column:
    """Return the column names whose values differ between two images, treating missing as null."""
    return F.expr(
        f"filter(array_union(map_keys({before_col}), map_keys({after_col})),"
        f" name -> NOT {before_col}[name] <=> {after_col}[name])"
    )
