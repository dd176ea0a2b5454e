"""Order reporting tables, maintained incrementally from CDC events.

Each view keeps a state table with the columns it needs from every source row, including tombstones,
so it can retract a row's previous contribution and ignore stale, out-of-order changes. The state
table and the reporting table are committed atomically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemirror.frames import last_per
from lakemirror.functions.casts import parse_money
from lakemirror.functions.routing import database_shard, is_table, logical_database
from lakemirror.lake.manifest import TableEdit
from lakemirror.lake.store import Snapshot
from lakemirror.lake.table import Table
from lakemirror.operators.changes import (
    ROW_KEY,
    SHARD_KEY,
    extract_changes,
    event_order,
    is_delete,
    get_latest_changes,
    read_table_changes,
)
from lakemirror.operators.envelopes import (
    prefilter_messages,
    parse_envelopes,
    ensure_min_partitions,
)
from lakemirror.settings import TableSettings
from lakemirror.streaming.sink import StreamView

ORDERS = ("mall", "trade_order")
ORDER_LINES = ("mall", "order_line")
# Payments are sharded across numbered databases: pay_0, pay_1 and so on.
PAYMENTS = ("pay", "payment")
SETTLED = "settled"
SUM_TYPE = "decimal(38,2)"


def _status_and_amount_columns() -> list[Column]:
    image = F.col("image")
    return [
        image["status"].alias("status"),
        parse_money(image["amount"]).alias("amount"),
    ]


def _upsert_state(
    state_table: Table, changes_df: DataFrame
) -> tuple[TableEdit, DataFrame]:
    """Upsert the latest change for each row, and return the edit and a changelog of live rows.

    The changelog's ``sign`` is 1 for added rows and -1 for removed rows. Unchanged rows in a
    rewritten file appear with both signs.
    """
    latest_df = get_latest_changes(changes_df.drop("image"))
    edit = state_table.upsert(
        latest_df, ROW_KEY, lambda df, key_cols: last_per(df, key_cols, event_order())
    )
    state_table = state_table.after(edit)
    added_df = state_table.read(edit.added).withColumn("sign", F.lit(1))
    removed_df = state_table.read(edit.removed).withColumn("sign", F.lit(-1))
    return edit, added_df.union(removed_df).filter(~is_delete())


@dataclass(frozen=True)
class OrderTotals(StreamView):
    """The count and total amount of live orders per shard and status."""

    STATE = "_views/order_totals_state"
    TABLE = "_views/order_totals"
    GROUP = ("dt", "status")

    def update(self, snapshot: Snapshot, batch_df: DataFrame) -> list[TableEdit]:
        changes_df = read_table_changes(
            ensure_min_partitions(batch_df), *ORDERS, *_status_and_amount_columns()
        )
        state_edit, changelog_df = _upsert_state(
            snapshot.table(self.STATE, ["dt"]), changes_df
        )
        deltas_df = changelog_df.selectExpr(
            *self.GROUP,
            "sign AS order_count",
            "IF(amount IS NULL, 0, sign) AS amounts_counted",
            "sign * coalesce(amount, 0) AS amount",
        )
        totals_edit = snapshot.table(self.TABLE).upsert(
            self._add_up(deltas_df),
            self.GROUP,
            lambda df, key_cols: self._add_up(df).filter("order_count > 0"),
        )
        return [state_edit, totals_edit]

    def read(self, snapshot: Snapshot) -> DataFrame:
        total_expr = "IF(amounts_counted > 0, amount, NULL) AS total_amount"
        return (
            snapshot.table(self.TABLE)
            .read()
            .selectExpr(*self.GROUP, "order_count", total_expr)
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.GROUP).agg(
            F.sum("order_count").alias("order_count"),
            F.sum("amounts_counted").alias("amounts_counted"),
            F.sum("amount").cast(SUM_TYPE).alias("amount"),
        )


@dataclass(frozen=True)
class WideOrders(StreamView):
    """One denormalized row per live order, with its line count and settled payment totals.

    The stored table has a row for every order ID referenced by an order, line or payment, holding
    its aggregates and the shards that contain an order with that ID. Lines and payments can
    therefore arrive before their order or be reassigned to another. Each batch only applies its
    deltas, regardless of how many lines an order already has.
    """

    STATE = "_views/wide_orders_state"
    TABLE = "_views/wide_orders"
    COUNTS = ("line_count", "payment_count", "amounts_counted")

    def update(self, snapshot: Snapshot, batch_df: DataFrame) -> list[TableEdit]:
        state_edit, changelog_df = _upsert_state(
            snapshot.table(self.STATE, SHARD_KEY), self._changes(batch_df)
        )
        deltas_df = self._differences(changelog_df)
        wide_table = snapshot.table(self.TABLE)
        schema = deltas_df.drop("former_orders").schema
        return [
            state_edit,
            wide_table.update_keys(deltas_df, ["order_id"], self._plus, schema),
        ]

    def read(self, snapshot: Snapshot) -> DataFrame:
        wide_df = snapshot.table(self.TABLE).read().selectExpr("*", "inline(orders)")
        paid_expr = "IF(amounts_counted > 0, amount, NULL) AS paid_amount"
        return wide_df.selectExpr(
            "dt", "order_id", "status", "line_count", "payment_count", paid_expr
        )

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        is_payment = (
            (logical_database("db") == PAYMENTS[0])
            & database_shard("db").isNotNull()
            & (F.col("tb") == PAYMENTS[1])
        )
        messages_df = prefilter_messages(
            ensure_min_partitions(batch_df),
            [tb for _, tb in (ORDERS, ORDER_LINES, PAYMENTS)],
        )
        envelopes_df = parse_envelopes(messages_df, images=True)
        order_id = F.when(is_table(*ORDERS), F.col("pk")).otherwise(
            F.col("image")["order_id"]
        )
        return extract_changes(
            envelopes_df.filter(
                is_table(*ORDERS) | is_table(*ORDER_LINES) | is_payment
            ),
            TableSettings(),
            order_id.alias("order_id"),
            *_status_and_amount_columns(),
        )

    def _differences(self, changelog_df: DataFrame) -> DataFrame:
        """Compute the batch's deltas per order ID. Each array holds at most one order per shard."""
        is_order = f"tb = '{ORDERS[1]}'"
        is_line = f"tb = '{ORDER_LINES[1]}'"
        is_paid = f"tb = '{PAYMENTS[1]}' AND status = '{SETTLED}'"
        orders_template = f"sort_array(collect_list((dt, status)) FILTER (WHERE {is_order} AND sign = {{}}))"
        return (
            changelog_df.filter("order_id IS NOT NULL")
            .groupBy("order_id")
            .agg(
                F.expr(f"sum(IF({is_line}, sign, 0)) AS line_count"),
                F.expr(f"sum(IF({is_paid}, sign, 0)) AS payment_count"),
                F.expr(
                    f"sum(IF({is_paid} AND amount IS NOT NULL, sign, 0)) AS amounts_counted"
                ),
                F.expr(f"sum(IF({is_paid}, sign * amount, NULL))")
                .cast(SUM_TYPE)
                .alias("amount"),
                F.expr(orders_template.format(1)).alias("orders"),
                F.expr(orders_template.format(-1)).alias("former_orders"),
            )
            .filter(f"{self._has_counts()} OR amount != 0 OR orders != former_orders")
        )

    def _plus(self, deltas_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        sum_template = "coalesce(s.{0} + d.{0}, s.{0}, d.{0}) AS {0}"
        retained_orders = "array_except(coalesce(s.orders, array()), coalesce(former_orders, array()))"
        return (
            existing_df.alias("s")
            .join(deltas_df.alias("d"), "order_id", "full")
            .selectExpr(
                "order_id",
                *map(sum_template.format, (*self.COUNTS, "amount")),
                f"{retained_orders} || coalesce(d.orders, array()) AS orders",
            )
            .filter(f"{self._has_counts()} OR size(orders) > 0")
        )

    def _has_counts(self) -> str:
        return " OR ".join(f"{name} != 0" for name in self.COUNTS)
