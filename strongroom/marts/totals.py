"""Purchase mart totals, maintained incrementally from CDC messages.

The totals are additive, so they can be updated with deltas. For each changed order, the items' old
contributions are retracted and their new ones are added. Other orders are not recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strongroom.cdc.changes import version_candidates
from strongroom.functions.measures import money_sum
from strongroom.marts.purchases import DATE_PRODUCT_KEYS, with_purchase_date
from strongroom.marts.refresh import Mart
from strongroom.model.sources import MONEY, ORDER_ITEMS, ORDERS
from strongroom.model.vault import POSITION_TYPE
from strongroom.operators.skew import join_dimension
from strongroom.operators.versions import get_latest_versions
from strongroom.storage.append_only import SegmentedTable
from strongroom.storage.scratch import materialize
from strongroom.storage.segments import date_zone_sql

PURCHASE_TOTALS = Mart("purchase_totals", "purchase_date", ("product_sku",))

_ORDER_KEY = "order_external_id"
_SALES_COLUMNS = (
    *ORDER_ITEMS.key,
    "order_date",
    "quantity",
    "total_price",
    "created_at",
)
_LEDGER_DDL = f"""
    source_table string, load_date timestamp_ntz, position {POSITION_TYPE},
    order_external_id string, product_sku string, order_date timestamp_ntz,
    quantity int, total_price {MONEY}, created_at timestamp_ntz, release int"""


def extract_sales_changes(change_log: DataFrame) -> DataFrame:
    """Extract order and item changes, keeping only the columns needed for the totals."""
    return version_candidates(change_log, [ORDERS, ORDER_ITEMS], _SALES_COLUMNS).drop(
        "business_key"
    )


def select_order_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(f"source_table = '{ORDERS.name}'").selectExpr(
        _ORDER_KEY, "load_date", "position", "order_date"
    )


def select_item_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(f"source_table = '{ORDER_ITEMS.name}'").selectExpr(
        *ORDER_ITEMS.key,
        "load_date",
        "position",
        "quantity",
        "total_price",
        "nvl(created_at, load_date) AS own_time",
    )


def compute_item_deltas(items: DataFrame, sign: int) -> DataFrame:
    """Return each dated item's delta to the daily totals; a ``sign`` of -1 retracts the item."""
    return items.selectExpr(
        *DATE_PRODUCT_KEYS,
        f"{sign}L AS item_count",
        f"{sign}L * nvl(quantity, 0) AS purchase_qty",
        f"{sign} * nvl(total_price, 0) AS total_purchase_amount",
    )


def aggregate_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*DATE_PRODUCT_KEYS).agg(
        expr("sum(item_count) AS item_count"),
        expr("sum(purchase_qty) AS purchase_qty"),
        expr(f"{money_sum('total_purchase_amount')} AS total_purchase_amount"),
    )


def _get_current_items(changes: DataFrame, counted_in: DataFrame) -> DataFrame:
    items = get_latest_versions(select_item_changes(changes), ORDER_ITEMS.key)
    return with_purchase_date(
        items,
        get_latest_versions(select_order_changes(changes), [_ORDER_KEY]),
        _ORDER_KEY,
        counted_in,
    )


class PurchaseTotals:
    """Item count, quantity and amount per day and product, backed by a change ledger.

    The ledger records the first release of the totals that includes each change. This makes
    replaying messages idempotent and lets the next run recover from a failed one.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.table = PURCHASE_TOTALS.table(spark, base_path)
        ledger_path = f"{base_path}/sales_ledger"
        zone_sql = date_zone_sql("load_date")
        self._ledger = SegmentedTable(
            spark, ledger_path, _LEDGER_DDL, ["position"], zone=zone_sql
        )

    def build(self, change_log: DataFrame) -> None:
        """Ingest the change log and recompute all totals."""
        ledger, _ = self._take_in(change_log)
        totals = aggregate_totals(
            compute_item_deltas(_get_current_items(ledger, ledger), 1)
        )
        self.table.replace(totals)

    def revisions(self, change_log: DataFrame) -> DataFrame:
        """Ingest the change log and return the changed totals with their stored values.

        An ``item_count`` of 0 marks a deleted row.
        """
        ledger, release = self._take_in(change_log)
        changed_order_keys = (
            ledger.filter(f"release = {release}").select(_ORDER_KEY).distinct()
        )
        after = materialize(
            join_dimension(ledger, changed_order_keys, _ORDER_KEY, "left_semi")
        )
        before = after.filter(f"release < {release}")
        deltas = aggregate_totals(
            compute_item_deltas(_get_current_items(after, after), 1).union(
                compute_item_deltas(_get_current_items(before, after), -1)
            )
        )
        stored = self.table.read().toDF(
            *DATE_PRODUCT_KEYS, "old_count", "old_qty", "old_amount"
        )
        return materialize(
            deltas.filter(
                "item_count != 0 OR purchase_qty != 0 OR total_purchase_amount != 0"
            )
            .join(stored, DATE_PRODUCT_KEYS, "left")
            .selectExpr(
                *DATE_PRODUCT_KEYS,
                "item_count + nvl(old_count, 0) AS item_count",
                "purchase_qty + nvl(old_qty, 0) AS purchase_qty",
                "total_purchase_amount + nvl(old_amount, 0) AS total_purchase_amount",
                "old_qty",
                "old_amount",
            )
        )

    def apply(self, revisions: DataFrame) -> None:
        """Overwrite only the affected partitions. Idempotent, as revisions hold absolute values."""
        dates = [
            day for (day,) in revisions.select("purchase_date").distinct().collect()
        ]
        if not dates:
            return
        date_literals = ", ".join(f"DATE '{day}'" for day in dates)
        stored = self.table.read().filter(f"purchase_date IN ({date_literals})")
        unchanged = stored.join(revisions, DATE_PRODUCT_KEYS, "left_anti")
        upserts = revisions.filter("item_count > 0").selectExpr(*stored.columns)
        self.table.replace_dates(unchanged.union(upserts), dates)

    def _take_in(self, change_log: DataFrame) -> tuple[DataFrame, int]:
        release = self.table.release_number() + 1
        incoming_changes = (
            extract_sales_changes(change_log)
            .distinct()
            .selectExpr("*", f"{release} AS release")
        )
        self._ledger.insert(incoming_changes)
        return self._ledger.read(), release


def revisions_to_changes(revisions: DataFrame) -> DataFrame:
    """Convert revisions that change quantity or amount into inserts, updates and deletes."""
    action_sql = """CASE
        WHEN old_qty IS NULL THEN 'insert'
        WHEN item_count = 0 THEN 'delete'
        ELSE 'update' END AS action"""
    return revisions.selectExpr(
        *DATE_PRODUCT_KEYS,
        action_sql,
        "old_qty",
        "old_amount",
        "IF(item_count > 0, purchase_qty, NULL) AS purchase_qty",
        "IF(item_count > 0, total_purchase_amount, NULL) AS total_purchase_amount",
    ).filter("NOT (purchase_qty <=> old_qty AND total_purchase_amount <=> old_amount)")
