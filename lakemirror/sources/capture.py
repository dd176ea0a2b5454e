"""Read a capture: a directory containing a recorded topic and the initial tables for its sync."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakemirror.frames import string_columns_ddl
from lakemirror.operators.envelopes import prefilter_messages, ensure_min_partitions
from lakemirror.settings import SETTING_SUFFIXES, TableSettings
from lakemirror.sources.catalog import CATALOG_SCHEMA
from lakemirror.sources.topic import FileTopic

ORDER_COLUMNS = (
    "id",
    "member_no",
    "status",
    "amount",
    "item_count",
    "is_gift",
    "remark",
    "created_at",
    "paid_at",
    "updated_at",
)
MEMBER_COLUMNS = (
    "member_no",
    "nickname",
    "email",
    "city",
    "birthday",
    "points",
    "prefs",
    "fax",
    "updated_at",
)
STOCK_DUMP_SCHEMA = (
    "sku_code string, depot string, on_hand bigint, reserved bigint, unit_cost decimal(10,2),"
    " dumped_at timestamp"
)


@dataclass(frozen=True)
class Capture:
    spark: SparkSession
    data_dir: str

    @property
    def topic(self) -> FileTopic:
        return FileTopic(self._path("binlog_messages"))

    @property
    def catalog_path(self) -> str:
        return self._path("source_columns")

    def messages(self) -> DataFrame:
        """Read the whole topic, with enough partitions to parse it on all cores."""
        return ensure_min_partitions(self.topic.read(self.spark))

    def messages_about(self, tables: Iterable[str]) -> DataFrame:
        """Prefilter the topic to the given ``db.tb`` names. Some unrelated messages may remain."""
        return prefilter_messages(
            self.messages(), [name.rpartition(".")[2] for name in tables]
        )

    def setting_entries(self) -> dict[str, str | None]:
        """Collect the per-table sync settings to the driver; there are only a few per table."""
        entries = self._read(
            "sync_settings", string_columns_ddl("setting_key", "setting_value")
        )
        return {
            key: value
            for key, value in entries.collect()
            if key.endswith(SETTING_SUFFIXES)
        }

    def table_settings(self) -> TableSettings:
        return TableSettings.parse(self.setting_entries())

    def stored_orders(self) -> DataFrame:
        """Read the lake copy of ``mall.trade_order`` from before the first message."""
        return self._read("lake_trade_order", string_columns_ddl(*ORDER_COLUMNS, "dt"))

    def stored_members(self) -> DataFrame:
        """Read the lake copy of ``crm.member`` from before the first message."""
        return self._read("lake_member", string_columns_ddl(*MEMBER_COLUMNS))

    def stock_dump(self) -> DataFrame:
        """A full read of ``wms.sku_stock``, taken chunk by chunk while writes went on."""
        return self._read("stock_dump", STOCK_DUMP_SCHEMA)

    def catalog(self) -> DataFrame:
        return self._read("source_columns", CATALOG_SCHEMA)

    def compaction_requests(self) -> DataFrame:
        return self._read("compaction_requests", "request_id bigint, args string")

    def _path(self, table: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))
