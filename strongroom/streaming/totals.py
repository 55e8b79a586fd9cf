"""Streaming aggregates that retract earlier contributions when their inputs are corrected.

Each batch looks up the previous contribution of the affected keys and applies the delta to the
stored aggregates. All tables are read as they were before the batch, so replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strongroom.analytics import cohorts
from strongroom.analytics.cohorts import CUSTOMER_KEY
from strongroom.marts import totals
from strongroom.marts.purchases import DATE_PRODUCT_KEYS, with_purchase_date
from strongroom.model.sources import ORDER_ITEMS, ORDERS
from strongroom.model.vault import POSITION_TYPE
from strongroom.operators.frames import union_all
from strongroom.operators.versions import get_latest_versions
from strongroom.storage.scratch import staged
from strongroom.storage.upserts import DELETED_COLUMN, UpsertTable
from strongroom.streaming.runner import run_stream

_ORDER_KEY = "order_external_id"
_VERSION_DDL = f"load_date timestamp_ntz, position {POSITION_TYPE}"
_COHORT_PERIOD_KEYS = ("cohort", "period")


class StreamingPurchaseTotals:
    """Maintains item count, quantity and amount per day and product from order and item changes."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._folder = base_path
        self._orders = UpsertTable(
            spark,
            f"{base_path}/live_orders",
            f"{_ORDER_KEY} string, {_VERSION_DDL}, order_date timestamp_ntz",
            ORDERS.key,
        )
        self._items = UpsertTable(
            spark,
            f"{base_path}/live_items",
            f"{ORDER_ITEMS.ddl((*ORDER_ITEMS.key, 'quantity', 'total_price'))}, {_VERSION_DDL}, "
            "own_time timestamp_ntz, purchase_date date",
            ORDER_ITEMS.key,
        )
        self._totals = UpsertTable(
            spark,
            f"{base_path}/live_purchase_totals",
            "purchase_date date, product_sku string, item_count bigint, purchase_qty bigint, "
            "total_purchase_amount decimal(38,2)",
            DATE_PRODUCT_KEYS,
        )

    def follow(self, stream: DataFrame, every: str | None = None) -> None:
        run_stream(stream, self.write_batch, self._folder, "purchase_totals", every)

    def write_batch(self, log: DataFrame, batch_id: int) -> None:
        with (
            staged(totals.extract_sales_changes(log)) as changes,
            staged(changes.select(_ORDER_KEY).distinct()) as changed_order_keys,
            staged(
                self._items.read(before=batch_id, matching=changed_order_keys)
            ) as old_items,
        ):
            old_orders = self._orders.read(before=batch_id, matching=changed_order_keys)
            candidates = totals.select_order_changes(changes).unionByName(old_orders)
            orders = self._orders.upsert(
                get_latest_versions(candidates, ORDERS.key), batch_id
            )

            candidates = totals.select_item_changes(changes).unionByName(
                old_items.drop("purchase_date")
            )
            dated_items = with_purchase_date(
                get_latest_versions(candidates, ORDER_ITEMS.key),
                orders,
                _ORDER_KEY,
                candidates,
            )
            items = self._items.upsert(dated_items, batch_id)

            deltas = totals.compute_item_deltas(items, 1).union(
                totals.compute_item_deltas(old_items, -1)
            )
            delta_keys = deltas.select(*DATE_PRODUCT_KEYS).distinct()
            new_totals = totals.aggregate_totals(
                deltas.unionByName(self._totals.read(batch_id, matching=delta_keys))
            )
            self._totals.upsert(
                new_totals.selectExpr("*", f"item_count = 0 AS {DELETED_COLUMN}"),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._totals.read()


class StreamingRetention:
    """Maintains cohort retention for a year. A late-arriving earlier order reassigns the customer's cohort."""

    def __init__(self, spark: SparkSession, base_path: str, year: int):
        self._folder = base_path
        self._year = year
        self._customers = UpsertTable(
            spark,
            f"{base_path}/live_customers_{year}",
            f"{CUSTOMER_KEY} string, cohort int, months int",
            [CUSTOMER_KEY],
        )
        self._cells = UpsertTable(
            spark,
            f"{base_path}/live_retention_{year}",
            "cohort int, period int, active_customers bigint",
            _COHORT_PERIOD_KEYS,
        )

    def follow(self, orders: DataFrame, every: str | None = None) -> None:
        order_dates = orders.select(CUSTOMER_KEY, "order_date")
        run_stream(
            order_dates,
            self.write_batch,
            self._folder,
            f"retention_{self._year}",
            every,
        )

    def write_batch(self, orders: DataFrame, batch_id: int) -> None:
        with (
            staged(cohorts.get_yearly_activity(orders, self._year)) as batch_activity,
            staged(
                self._customers.read(
                    batch_id, matching=batch_activity.select(CUSTOMER_KEY)
                )
            ) as old_activity,
        ):
            merged_activity = (
                batch_activity.unionByName(old_activity)
                .groupBy(CUSTOMER_KEY)
                .agg(expr("min(cohort) AS cohort"), expr("bit_or(months) AS months"))
            )
            new_activity = self._customers.upsert(merged_activity, batch_id)

            old_counts = self._cells.read(before=batch_id)
            new_counts = (
                union_all(
                    [
                        old_counts,
                        self._activity(new_activity, 1),
                        self._activity(old_activity, -1),
                    ]
                )
                .groupBy(*_COHORT_PERIOD_KEYS)
                .agg(expr("sum(active_customers) AS active_customers"))
                .selectExpr("*", f"active_customers = 0 AS {DELETED_COLUMN}")
            )
            self._cells.upsert(new_counts, batch_id)

    def _activity(self, customers: DataFrame, sign: int) -> DataFrame:
        periods = cohorts.explode_active_periods(customers, self._year)
        return periods.selectExpr(*_COHORT_PERIOD_KEYS, f"{sign}L AS active_customers")

    def read(self) -> DataFrame:
        return cohorts.with_retention(self._cells.read())
