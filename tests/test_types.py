"""Tests for MySQL column type parsing, Spark type mapping and casts from strings."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemirror.frames import create_local_df
from lakemirror.functions.casts import to_supported_type, parse_text
from lakemirror.functions.mysql_types import spark_type, parse_column_type
from lakemirror.operators.envelopes import data_messages
from lakemirror.operators.schemas import infer_table_schemas
from tests.support.messages import insert, make_messages_df


def test_parses_column_type_into_name_precision_scale_and_signedness(spark):
    expected = {
        "int(11)": ("int", 11, 0, True),
        "int(10) unsigned zerofill": ("int", 10, 0, False),
        "decimal": ("decimal", 38, 18, True),
        "numeric unsigned": ("numeric unsigned", 38, 18, False),
        "decimal(10)": ("decimal", 10, 0, True),
        " DECIMAL( 10 , -2 ) UNSIGNED ": ("decimal", 10, -2, False),
        "float(7,3)": ("float", 0, 0, True),
        "enum('1')": ("enum", 0, 0, True),
        "text": ("text", 0, 0, True),
    }
    input_df = create_local_df(spark, zip(expected), "text string")
    parsed_rows = input_df.select("text", *parse_column_type(F.col("text"))).collect()
    assert {mysql_type: tuple(parts) for mysql_type, *parts in parsed_rows} == expected


def test_maps_mysql_types_and_jdbc_codes_to_spark_types(spark):
    expected = {
        ("bit(1)", -7): "boolean",
        ("tinyint(1) unsigned", -6): "int",
        ("int(11)", 4): "int",
        ("INT UNSIGNED", 4): "bigint",
        ("bigint(20) unsigned", -5): "decimal(20,0)",
        ("float", 6): "float",
        ("float", 7): "double",
        ("decimal", 3): "decimal(38,18)",
        ("decimal(0,0)", 3): "decimal(38,18)",
        ("numeric(10)", 2): "decimal(10,0)",
        ("decimal(65,30)", 3): "decimal(38,30)",
        ("date", 91): "date",
        ("time", 92): "timestamp",
        ("blob", 2004): "binary",
        ("JSON", -4): "string",
        ("geometry", 1111): "string",
        ("int", None): "string",
    }
    input_df = create_local_df(spark, expected, "text string, code int")
    mapped_rows = input_df.select(
        "*", spark_type(F.col("text"), F.col("code"))
    ).collect()
    assert {
        (mysql_type, jdbc_code): type_name
        for mysql_type, jdbc_code, type_name in mapped_rows
    } == expected


@pytest.mark.parametrize(
    ("type_name", "readable", "unreadable"),
    [
        ("boolean", {"1": True, "FALSE": False}, ["yes", "01", ""]),
        (
            "int",
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "1\n", "1.0"],
        ),
        ("decimal(4,2)", {"-0.125": Decimal("-0.13"), "3": 3}, ["99.995", ".5", "1e1"]),
        ("float", {"1.5e2": 150.0}, ["1e39", "NaN", "Infinity", "1f"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "0000-00-00", "2024-1-1"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-31 02:30:00.5": datetime(2024, 3, 31, 2, 30, 0, 500_000)},
            ["2024-03-31", "2024-03-31 02:30:00Z", "2024-03-31 23:59:60"],
        ),
        ("binary", {"\xff\x00": b"\xff\x00", "€": "€".encode(), "": b""}, []),
    ],
)
def test_parse_text_casts_valid_values_and_returns_null_otherwise(
    spark, type_name, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None])
    input_df = create_local_df(spark, zip(expected), "text string")
    assert (
        dict(input_df.select("text", parse_text(F.col("text"), type_name)).collect())
        == expected
    )


def test_unsupported_decimal_types_are_widened():
    assert to_supported_type("decimal(5,-2)") == "decimal(7,0)"
    assert to_supported_type("decimal(2,5)") == "decimal(5,5)"
    assert to_supported_type("decimal(10,2)") == "decimal(10,2)"


def test_inferred_schema_uses_latest_types_and_keeps_dropped_columns(spark):
    newer_message = insert(
        2, "1", table="item_2", types={"id": ("bigint", -5), "v": ("point", 1111)}
    )
    older_message = insert(
        1, "1", table="item_1", types={"id": ("int", 4), "gone": ("date", 91)}
    )
    envelopes = data_messages(
        make_messages_df(spark, newer_message, older_message), dictionaries=True
    )
    schema = infer_table_schemas(envelopes)["shop", "item"]
    assert schema.simpleString() == "struct<id:bigint,v:string,gone:date>"
    assert all(field.nullable for field in schema)
