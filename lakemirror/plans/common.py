"""Constants and setup helpers shared by several jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakemirror.frames import string_columns_ddl
from lakemirror.lake.manifest import TableEdit
from lakemirror.lake.mirror import Mirror
from lakemirror.lake.store import Lake
from lakemirror.operators.changes import read_changes, read_table_changes
from lakemirror.scratch import generate_unique_path
from lakemirror.settings import TableSettings
from lakemirror.sources.capture import MEMBER_COLUMNS, ORDER_COLUMNS, Capture
from lakemirror.streaming.orders import ORDERS

ORDER_KEY = "id"
MEMBERS = ("crm", "member")
MEMBER_KEY = "member_no"
STOCK = ("wms", "sku_stock")
STOCK_KEY = "sku_code"

# Schemas of the stored tables, including columns later added at the source.
ORDER_SCHEMA = string_columns_ddl(*ORDER_COLUMNS, "channel", "dt")
MEMBER_SCHEMA = string_columns_ddl(*MEMBER_COLUMNS, "tier")


def new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, generate_unique_path(spark, "lake"))


def with_stored_keys(settings: TableSettings) -> TableSettings:
    """Override the order and member key columns with those used by their stored copies."""
    stored_keys = {".".join(ORDERS): ORDER_KEY, ".".join(MEMBERS): MEMBER_KEY}
    return replace(settings, key_columns={**settings.key_columns, **stored_keys})


def read_all_changes(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the changes of all tables in a capture, using its configured key columns."""
    capture = Capture(spark, data_dir)
    return read_changes(capture.messages(), capture.table_settings(), *extra_columns)


def read_order_changes(capture: Capture, *extra_columns: str) -> DataFrame:
    return read_table_changes(
        capture.messages(), *ORDERS, *extra_columns, key_column=ORDER_KEY
    )


def read_member_changes(capture: Capture) -> DataFrame:
    return read_table_changes(capture.messages(), *MEMBERS, key_column=MEMBER_KEY)


def read_stock_changes(capture: Capture) -> DataFrame:
    return read_table_changes(capture.messages(), *STOCK, key_column=STOCK_KEY).filter(
        "dt IS NULL"
    )


def load_orders(lake: Lake, capture: Capture) -> TableEdit:
    """Bootstrap the order mirror, partitioned by shard, from the stored copy."""
    return Mirror.open(lake.snapshot(), *ORDERS).load(
        capture.stored_orders(), ORDER_KEY
    )


def load_members(lake: Lake, capture: Capture) -> TableEdit:
    """Bootstrap the unpartitioned member mirror from the stored copy."""
    mirror = Mirror.open(lake.snapshot(), *MEMBERS, partition_by=())
    return mirror.load(capture.stored_members(), MEMBER_KEY)
