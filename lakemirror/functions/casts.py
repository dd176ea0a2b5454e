"""Strict casts from stored strings. Malformed values become null instead of failing the job.

Spark's built-in casts trim whitespace and accept forms such as ``+1``, ``NaN`` or ``2024``. MySQL
emits none of these, so each value is validated against its type's format before casting.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import quoted
from lakemirror.functions.mysql_types import MAX_PRECISION

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(\.[0-9]+)?"
FLOAT_PATTERN = rf"{DECIMAL_PATTERN}([eE][+-]?[0-9]+)?"
MONEY_PATTERN = r"-?[0-9]{1,12}(\.[0-9]{1,2})?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATETIME_PATTERN = (
    DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
)

_PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal": DECIMAL_PATTERN,
    "float": FLOAT_PATTERN,
    "double": FLOAT_PATTERN,
    "date": DATE_PATTERN,
    "timestamp_ntz": DATETIME_PATTERN,
}


def matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def to_supported_type(type_name: str) -> str:
    """Return ``type_name``, widening a decimal type that Spark would reject to one it supports."""
    decimal_match = re.fullmatch(r"decimal\((\d+),(-?\d+)\)", type_name)
    if not decimal_match:
        return type_name
    precision = int(decimal_match[1])
    scale = int(decimal_match[2])
    if scale < 0:
        precision = min(precision - scale, MAX_PRECISION)
        scale = 0
    return f"decimal({max(precision, scale)},{scale})"


def parse_text(text: Column, type_name: str) -> Column:
    """Cast a string to the named Spark type, returning null if it is malformed or out of range."""
    if type_name == "string":
        return text
    if type_name == "boolean":
        lowercase = F.lower(text)
        return F.when(lowercase.isin("1", "true"), True).when(
            lowercase.isin("0", "false"), False
        )
    if type_name == "binary":
        # Binlog readers encode bytes as Latin-1, so any character outside it implies actual text.
        is_latin1 = ~text.rlike(r"[^\x00-\xff]")
        return F.when(is_latin1, F.encode(text, "ISO-8859-1")).otherwise(
            text.cast("binary")
        )
    pattern = _PATTERNS_BY_TYPE[type_name.partition("(")[0]]
    value = F.when(
        matches_pattern(text, pattern), text.try_cast(to_supported_type(type_name))
    )
    if type_name in ("float", "double"):
        return F.when(F.abs(value) < float("inf"), value)
    return value


def parse_money(text: Column) -> Column:
    """An amount of up to twelve digits and two decimals, exactly; null for anything else."""
    return F.when(matches_pattern(text, MONEY_PATTERN), text.try_cast("decimal(14,2)"))


def matches_type_family(text: Column, family: Column) -> Column:
    """Check that a string has the format of its ``value_family``, ignoring numeric ranges."""
    return (
        F.when(family == "integer", matches_pattern(text, INTEGER_PATTERN))
        .when(family == "number", matches_pattern(text, FLOAT_PATTERN))
        .when(family == "date", parse_text(text, "date").isNotNull())
        .when(family == "datetime", parse_text(text, "timestamp_ntz").isNotNull())
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns listed in ``column_types``, leaving all other columns unchanged."""
    return df.select(
        *(
            parse_text(F.col(quoted(name)), column_types.get(name, "string")).alias(
                name
            )
            for name in df.columns
        )
    )
