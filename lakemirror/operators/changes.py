"""Extract row changes: the row images of data messages, keyed and routed to a logical table.

A change has a *position* in the topic, a *row key* (the row it applies to), an ``op`` and an
``image``. Changes with the same row key are sorted by *event order*. This is a total order, so the
latest change is deterministic however the input is partitioned, duplicated or delayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import drop_exact_duplicates, last_per
from lakemirror.functions.routing import is_table
from lakemirror.operators.envelopes import (
    DELETE,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    UPDATE,
    prefilter_messages,
    parse_envelopes,
)
from lakemirror.settings import DEFAULT_KEY_COLUMN, TableSettings

SHARD_KEY = ("db", "tb", "dt")
ROW_KEY = (*SHARD_KEY, "pk")
CHANGE_POSITION = (*MESSAGE_POSITION, "pos")
EVENT_ORDER = (*MESSAGE_ORDER, "pos")
CHANGE_COLUMNS = (*ROW_KEY, "op", *EVENT_ORDER, "image")


def event_order() -> Column:
    return F.expr(f"struct({', '.join(EVENT_ORDER)})")


def is_delete() -> Column:
    return F.expr(f"op = '{DELETE}'")


def explode_row_images(envelopes: DataFrame) -> DataFrame:
    """Explode data messages into one row per image, with the envelope header and index ``pos``."""
    return (
        envelopes.filter("is_data")
        .selectExpr("*", "posexplode(images) AS (pos, image)")
        .drop("images", "payload")
    )


def keyed_images(envelopes: DataFrame, tables: TableSettings) -> DataFrame:
    """Return row images with their primary key as ``pk``, which is null if the key is missing."""
    return explode_row_images(envelopes).withColumn(
        "pk", tables.key_of(lambda name: F.col("image")[name])
    )


def extract_changes(
    envelopes: DataFrame, tables: TableSettings, *extra_cols: Column | str
) -> DataFrame:
    """Return images with a primary key, as ``CHANGE_COLUMNS`` plus the envelope's ``extra_cols``."""
    return (
        keyed_images(envelopes, tables)
        .filter("pk IS NOT NULL")
        .select(*CHANGE_COLUMNS, *extra_cols)
    )


def keyless_images(envelopes: DataFrame, tables: TableSettings) -> DataFrame:
    """Return the images that cannot be applied because their primary key is missing or null."""
    has_key_columns = (
        "size(wanted) > 0 AND size(array_except(wanted, map_keys(image))) = 0"
    )
    return deduplicate_changes(
        keyed_images(envelopes, tables)
        .filter("pk IS NULL")
        .withColumn("wanted", tables.key_names())
        .selectExpr(
            *SHARD_KEY,
            "op",
            *EVENT_ORDER,
            "msg_time",
            "source_table",
            "array_join(wanted, ',') AS key_column",
            f"IF({has_key_columns}, 'key_null', 'key_missing') AS reason",
            "key_names",
            "image",
        )
    )


def read_changes(
    messages: DataFrame, tables: TableSettings, *extra_cols: Column | str
) -> DataFrame:
    """Parse raw messages into changes. Duplicate messages produce duplicate changes."""
    return extract_changes(parse_envelopes(messages, images=True), tables, *extra_cols)


def read_table_changes(
    messages: DataFrame,
    db: str,
    tb: str,
    *extra_cols: Column | str,
    key_column: str = DEFAULT_KEY_COLUMN,
) -> DataFrame:
    """Read the changes of one logical table, filtering out most other messages before parsing."""
    envelopes = parse_envelopes(prefilter_messages(messages, [tb]), images=True).filter(
        is_table(db, tb)
    )
    return extract_changes(
        envelopes, TableSettings({f"{db}.{tb}": key_column}), *extra_cols
    )


def read_changes_with_before_images(
    messages: DataFrame, tables: TableSettings
) -> DataFrame:
    return extract_changes_with_before_images(
        parse_envelopes(messages, images=True, old_images=True), tables
    )


def extract_changes_with_before_images(
    envelopes: DataFrame, tables: TableSettings
) -> DataFrame:
    """Return changes with each update's before image (``old_image``) and changed key (``old_pk``)."""
    # Zip before exploding to avoid copying a large array into every output row.
    pairs = F.expr(
        "slice(arrays_zip(images, coalesce(old_images, array())), 1, size(images))"
    )
    pair_type = "array<struct<image: map<string,string>, old: map<string,string>>>"
    image = F.col("pair.image")
    old_image = F.expr(f"IF(op = '{UPDATE}', pair.old, NULL)")
    pk = tables.key_of(lambda name: image[name])
    old_pk = tables.key_of(lambda name: F.coalesce(old_image[name], image[name]))
    return (
        envelopes.filter("is_data")
        .select("*", F.posexplode(pairs.cast(pair_type)).alias("pos", "pair"))
        .withColumns(
            {"pk": pk, "old_pk": old_pk, "image": image, "old_image": old_image}
        )
        .filter("pk IS NOT NULL")
        .selectExpr(*CHANGE_COLUMNS, "old_image", "nullif(old_pk, pk) AS old_pk")
    )


def deduplicate_changes(df: DataFrame) -> DataFrame:
    """Keep one row per change position. Use this before counting or listing changes."""
    return drop_exact_duplicates(df, CHANGE_POSITION)


def get_last_image_per_message(changes: DataFrame) -> DataFrame:
    """Return the last image per message and key, with the key's image count as ``images``.

    Each group covers one key of one message, so the message size bounds the ``collect_set``.
    """
    group_cols = [*MESSAGE_POSITION, "pk"]
    value_cols = [name for name in changes.columns if name not in group_cols]
    return (
        changes.groupBy(*group_cols)
        .agg(
            F.max_by(F.struct(*value_cols), "pos").alias("last"),
            F.size(F.collect_set("pos")).cast("bigint").alias("images"),
        )
        .select(*group_cols, "last.*", "images")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each row key, including deletes."""
    return last_per(changes, ROW_KEY, event_order())


def live_rows(changes: DataFrame) -> DataFrame:
    """Return the latest change for each row key, excluding deleted rows."""
    return get_latest_changes(changes).filter(~is_delete())
