"""Map MySQL column type strings and JDBC type codes to Spark types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# java.sql.Types codes, grouped by type family.
BOOLEAN_CODES = (-7, 16)
SMALL_INTEGER_CODES = (-6, 5)
INTEGER_CODE = 4
BIGINT_CODE = -5
FLOAT_CODE = 6
DOUBLE_CODES = (7, 8)
DECIMAL_CODES = (2, 3)
DATE_CODE = 91
TIME_CODE = 92
TIMESTAMP_CODE = 93
BINARY_CODES = (-2, -3, -4, 2004)

# Spark's maximum decimal precision, and the scale for decimals declared without a precision.
MAX_PRECISION = 38
DEFAULT_SCALE = 18

_PRECISION_PATTERN = r"\(\s*([0-9]+)\s*\)"
_PRECISION_SCALE_PATTERN = r"\(\s*([0-9]+)\s*,\s*(-?[0-9]+)\s*\)"
_PRECISION_OPTIONAL_SCALE_PATTERN = r"\(\s*([0-9]+)\s*(?:,\s*(-?[0-9]+)\s*)?\)"


def is_unsigned(mysql_type: Column) -> Column:
    return F.coalesce(F.lower(mysql_type).contains("unsigned"), F.lit(False))


def parse_column_type(mysql_type: Column) -> list[Column]:
    """Parse a MySQL type into ``type_name``, ``type_precision``, ``type_scale`` and ``is_signed``.

    Case, surrounding spaces and trailing attributes such as ``zerofill`` are ignored. A
    ``(precision, scale)`` pair applies only to fixed-point types; in ``float(7,3)`` it is a
    display format.
    """
    normalized = F.trim(F.lower(mysql_type))
    decimal_pattern = rf"^(?:decimal|numeric)\s*{_PRECISION_SCALE_PATTERN}"
    is_unsized_decimal = normalized.rlike(r"^(decimal|numeric)(\s[^(]*)?\z")

    def extract_int(pattern: str, group: int) -> Column:
        return F.regexp_extract(normalized, pattern, group).try_cast("int")

    precision = F.coalesce(
        extract_int(decimal_pattern, 1),
        extract_int(rf"^\w+\s*{_PRECISION_PATTERN}", 1),
        F.lit(0),
    )
    scale = F.coalesce(extract_int(decimal_pattern, 2), F.lit(0))
    return [
        F.substring_index(normalized, "(", 1).alias("type_name"),
        F.when(is_unsized_decimal, MAX_PRECISION)
        .otherwise(precision)
        .alias("type_precision"),
        F.when(is_unsized_decimal, DEFAULT_SCALE).otherwise(scale).alias("type_scale"),
        (~is_unsigned(mysql_type)).alias("is_signed"),
    ]


def _decimal_type(mysql_type: Column) -> Column:
    def extract_capped(group: int) -> Column:
        number = F.regexp_extract(
            mysql_type, _PRECISION_OPTIONAL_SCALE_PATTERN, group
        ).try_cast("double")
        return F.least(F.coalesce(number, F.lit(0.0)), F.lit(MAX_PRECISION)).try_cast(
            "int"
        )

    declared_type = F.format_string(
        "decimal(%d,%d)", extract_capped(1), extract_capped(2)
    )
    default_type = f"decimal({MAX_PRECISION},{DEFAULT_SCALE})"
    return F.replace(declared_type, F.lit("decimal(0,0)"), F.lit(default_type))


def spark_type(mysql_type: Column, jdbc_code: Column) -> Column:
    """Return the name of the Spark type that can hold every value of a source column.

    Unsigned integers are promoted to the next wider type. Unknown codes fall back to ``string``,
    so that a new source type never fails a job.
    """
    unsigned = is_unsigned(mysql_type)
    return (
        F.when(F.lower(mysql_type) == "json", "string")
        .when(jdbc_code.isin(*BOOLEAN_CODES), "boolean")
        .when(jdbc_code.isin(*SMALL_INTEGER_CODES), "int")
        .when(jdbc_code == INTEGER_CODE, F.when(unsigned, "bigint").otherwise("int"))
        .when(
            jdbc_code == BIGINT_CODE,
            F.when(unsigned, "decimal(20,0)").otherwise("bigint"),
        )
        .when(jdbc_code == FLOAT_CODE, "float")
        .when(jdbc_code.isin(*DOUBLE_CODES), "double")
        .when(jdbc_code.isin(*DECIMAL_CODES), _decimal_type(mysql_type))
        .when(jdbc_code == DATE_CODE, "date")
        .when(jdbc_code.isin(TIME_CODE, TIMESTAMP_CODE), "timestamp")
        .when(jdbc_code.isin(*BINARY_CODES), "binary")
        .otherwise("string")
    )


def value_type(mysql_type: Column, jdbc_code: Column) -> Column:
    """Return the name of the Spark type that stored strings are cast to on read.

    This differs from ``spark_type`` where a cast would have to assume missing information: a time
    of day has no date and stays a string, and a datetime has no time zone and becomes
    ``timestamp_ntz``.
    """
    read_type = F.replace(
        spark_type(mysql_type, jdbc_code), F.lit("timestamp"), F.lit("timestamp_ntz")
    )
    return F.when(jdbc_code == TIME_CODE, "string").otherwise(read_type)


def value_family(jdbc_code: Column) -> Column:
    """Return the type family used to validate a column's values, or null if any string is valid."""
    return (
        F.when(
            jdbc_code.isin(*SMALL_INTEGER_CODES, INTEGER_CODE, BIGINT_CODE), "integer"
        )
        .when(jdbc_code.isin(*DECIMAL_CODES, FLOAT_CODE, *DOUBLE_CODES), "number")
        .when(jdbc_code == DATE_CODE, "date")
        .when(jdbc_code == TIMESTAMP_CODE, "datetime")
    )
