"""Parse raw topic payloads into envelopes: JSON objects with the changed rows of one source table.

A *message* is identified by its topic position, ``(msg_partition, msg_offset)``, and can be
delivered more than once. Steps that count or list messages call ``deduplicate_messages`` after
dropping the columns they don't need; steps that keep the latest value are unaffected by duplicates.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import drop_exact_duplicates
from lakemirror.functions.routing import logical_table, table_shard

MESSAGE_POSITION = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("ts", "msg_offset", "msg_partition")
LOGICAL_TABLE = ("db", "tb")
PHYSICAL_TABLE = ("db", "source_table")

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
TRUNCATE = "TRUNCATE"

# Required fields of a data message, in validation order.
REQUIRED_FIELDS = ("database", "table", "ts", "data", "sqlType", "mysqlType")

# from_json stops after the first JSON value and ignores trailing content. To detect that, each
# payload is wrapped in an array with an end marker, which is the second item only if the payload is
# exactly one complete object. The marker is random per application, so a payload cannot spoof it.
_END_MARKER = secrets.token_hex(16)
_WRAPPED_PAYLOAD = (
    f"""'{{"items":[' || string(payload) || ',{{"type":"{_END_MARKER}"}}]}}'"""
)
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'maxStringLen', '{2**31 - 1}', 'columnNameOfCorruptRecord', 'corrupt')"
)
# format_string decodes the bytes and replaces invalid sequences. Much faster than is_valid_utf8.
_IS_UTF8 = "format_string('%s', string(payload)) = string(payload)"
_IS_COMPLETE_OBJECT = f"corrupt IS NULL AND size(items) = 2 AND get(items, 1).type = '{_END_MARKER}' AND {_IS_UTF8}"

_IMAGE_TYPE = "map<string,string>"
# An object parsed as an empty struct is validated and counted, but its fields are not deserialized.
_SKIPPED_IMAGE_TYPE = "struct<>"


def _build_envelope_schema(images: bool, old_images: bool, dictionaries: bool) -> str:
    dictionary_type = "string" if dictionaries else _SKIPPED_IMAGE_TYPE
    return (
        "struct<type: string, database: string, table: string, ts: bigint, es: bigint,"
        " isDdl: boolean, sql: string, pkNames: array<string>,"
        f" data: array<{_IMAGE_TYPE if images else _SKIPPED_IMAGE_TYPE} >,"
        f" old: array<{_IMAGE_TYPE if old_images else _SKIPPED_IMAGE_TYPE} >,"
        f" sqlType: {dictionary_type}, mysqlType: {dictionary_type} >"
    )


def parse_envelopes(
    messages: DataFrame,
    *,
    images: bool = False,
    old_images: bool = False,
    dictionaries: bool = False,
) -> DataFrame:
    """Parse each payload and add the envelope fields as columns, keeping invalid messages.

    The flags select which large fields are decoded. ``images`` and ``old_images`` become arrays of
    maps. The type dictionaries ``mysql_types`` and ``jdbc_types`` remain JSON strings, because they
    have low cardinality and strings can be grouped before parsing.

    The result also has ``parsed`` (the payload is exactly one complete UTF-8 JSON object), ``op``
    (the uppercased type), ``is_dml``, ``missing_member``, ``is_data`` and the routing columns
    ``tb`` and ``dt``.
    """
    envelope_schema = _build_envelope_schema(images, old_images, dictionaries)
    wrapper_schema = f"items array<{envelope_schema} >, corrupt string"
    passthrough_cols = messages.columns
    missing_field_cases = " ".join(
        f"WHEN e.{name} IS NULL THEN '{name}'" for name in REQUIRED_FIELDS
    )
    # The generators block predicate pushdown, which would otherwise repeat the parse in each filter.
    return (
        messages.selectExpr(
            "*",
            f"inline(array(from_json({_WRAPPED_PAYLOAD}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})))",
        )
        .selectExpr(
            *passthrough_cols,
            f"explode(array(IF({_IS_COMPLETE_OBJECT}, get(items, 0), NULL))) AS e",
        )
        .selectExpr(
            *passthrough_cols,
            "e IS NOT NULL AS parsed",
            "e.database AS db",
            "e.table AS source_table",
            "e.type AS msg_type",
            "upper(e.type) AS op",
            "e.ts AS ts",
            "e.es AS commit_ts",
            "e.isDdl AS is_ddl",
            "e.sql AS statement",
            "e.pkNames AS key_names",
            "e.data AS images",
            "e.old AS old_images",
            "e.mysqlType AS mysql_types",
            "e.sqlType AS jdbc_types",
            f"(upper(e.type) IN ('{INSERT}', '{UPDATE}', '{DELETE}')) IS TRUE AS is_dml",
            f"CASE {missing_field_cases} END AS missing_member",
        )
        .withColumns(
            {
                "is_data": F.expr("is_dml AND missing_member IS NULL"),
                "tb": logical_table("source_table"),
                "dt": table_shard("source_table"),
            }
        )
    )


def data_messages(messages: DataFrame, **parse_options: bool) -> DataFrame:
    """Return the envelopes with valid row changes; ``parse_options`` go to ``parse_envelopes``."""
    return parse_envelopes(messages, **parse_options).filter("is_data")


def deduplicate_messages(df: DataFrame) -> DataFrame:
    return drop_exact_duplicates(df, MESSAGE_POSITION)


def is_rejected() -> Column:
    """Match invalid messages that may hold row changes. DDL and other non-DML types are only skipped."""
    return F.expr("msg_type IS NULL OR (is_dml AND NOT is_data)")


def rejected_messages(envelopes: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw payload and rejection reason."""
    reason = """
        CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
             WHEN NOT parsed THEN 'not_object'
             WHEN msg_type IS NULL THEN 'no_type'
             ELSE 'missing_member' END"""
    return deduplicate_messages(
        envelopes.filter(is_rejected()).selectExpr(
            *MESSAGE_POSITION,
            "msg_time",
            f"{reason} AS reason",
            "IF(is_dml, missing_member, NULL) AS member_name",
            "payload",
        )
    )


def prefilter_messages(
    messages: DataFrame, keywords: Iterable[str], ignore_case: bool = False
) -> DataFrame:
    """Filter out, before parsing, the messages that cannot contain any of ``keywords``.

    JSON encodes ASCII letters, digits and underscores either literally or as a ``\\u00`` escape, so
    a payload with neither the keyword nor such an escape cannot match. If any keyword contains
    other characters, no filter is applied.
    """
    keywords = sorted(set(keywords))
    if not all(re.fullmatch(r"\w+", keyword, re.ASCII) for keyword in keywords):
        return messages
    match_template = (
        "string(payload) RLIKE '(?i){}'"
        if ignore_case
        else "contains(string(payload), '{}')"
    )
    has_unicode_escape = "contains(string(payload), chr(92) || 'u00')"
    return messages.filter(
        " OR ".join([*map(match_template.format, keywords), has_unicode_escape])
    )


def ensure_min_partitions(messages: DataFrame) -> DataFrame:
    """Repartition so that parsing uses all cores when the input has too few partitions."""
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    if 2 * messages.rdd.getNumPartitions() > parallelism:
        return messages
    return messages.repartition(parallelism, *MESSAGE_POSITION)
