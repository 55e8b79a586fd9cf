"""Delivery mart: daily orders, quantity, processing time, delays and customers per warehouse.

Metrics are defined at *line* grain: one row per shipment, order, item and customer. Those rows are
never materialized. Shipments are pre-aggregated by day, warehouse and order, which avoids skew from
hot orders, and the aggregates are then weighted by each order's line count and quantity.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from strongroom.functions.keys import mart_id
from strongroom.functions.measures import DELIVERED_LATE, EPOCH, micros_between, minutes
from strongroom.functions.sql import timestamp_literal
from strongroom.marts.purchases import deduplicate_exported_items
from strongroom.marts.refresh import Mart
from strongroom.model import vault as model
from strongroom.operators.distinct import count_reachable
from strongroom.operators.frames import union_all
from strongroom.operators.skew import join_dimension
from strongroom.storage.scratch import materialize
from strongroom.vault.store import Vault

DELIVERY_MART = Mart("warehouse_delivery", "shipment_date", ("warehouse_id",))
DATE_WAREHOUSE_KEYS = ("shipment_date", "warehouse_code")

VAULT_INPUTS = (
    model.SAT_SHIPMENT_DETAILS,
    model.SAT_ORDER_ITEM_DETAILS,
    model.SAT_WAREHOUSE_DETAILS,
    model.LINK_SHIPMENT_WAREHOUSE,
    model.LINK_SHIPMENT_ORDER,
    model.LINK_ORDER_ITEM,
    model.LINK_ORDER_USER,
    model.HUB_SHIPMENT,
    model.HUB_WAREHOUSE,
)

_SHIPMENT = model.HUB_SHIPMENT.key
_WAREHOUSE = model.HUB_WAREHOUSE.key
_ORDER = model.HUB_ORDER.key
_USER = model.HUB_USER.key
_PROCESSING_TIME = micros_between("created_date", "dispatched_date")
_SHIPMENT_DATE = "DATE(created_date) AS shipment_date"


def _avg_minutes_sql(total_micros: str, weight: str) -> str:
    return f"try_divide({minutes(total_micros)}, {weight})"


def _aggregate_shipments_by_order(
    shipments: DataFrame, warehouse_key: str, order_key: str
) -> DataFrame:
    """Aggregate shipments by day, warehouse and order. Requires an ``is_late`` column."""
    return shipments.groupBy(expr(_SHIPMENT_DATE), warehouse_key, order_key).agg(
        expr("count(*) AS shipments"),
        expr("count_if(is_late) AS late"),
        expr("count(dispatched_date) AS dispatched"),
        expr(f"sum({_PROCESSING_TIME}) AS micros"),
        expr(f"sum({micros_between(EPOCH, 'dispatched_date')}) AS dispatch_times"),
    )


def _line_weighted_aggregates(order_key: str) -> list[Column]:
    """Return aggregate expressions over per-order rows with nullable ``lines`` and ``quantity``."""
    avg_processing_sql = _avg_minutes_sql(
        "sum(micros * nvl(lines, 1))", "sum(dispatched * nvl(lines, 1))"
    )
    return [
        expr(f"count({order_key}) AS order_count"),
        expr("nvl(sum(quantity * shipments), 0) AS total_shipment_qty"),
        expr(f"{avg_processing_sql} AS avg_processing_time_min"),
        expr("sum(late) AS delayed_orders_count"),
    ]


def _build_mart_rows(measures: DataFrame) -> DataFrame:
    return measures.selectExpr(
        *DATE_WAREHOUSE_KEYS,
        f"{mart_id('warehouse_code')} AS warehouse_id",
        "coalesce(warehouse_name, warehouse_code, 'Unknown Warehouse') AS warehouse_name",
        "order_count",
        "total_shipment_qty",
        "avg_processing_time_min",
        "delayed_orders_count",
        "unique_customers_count",
    )


def _created_between_sql(start_date: date, end_date: date) -> str:
    return f"created_date >= {timestamp_literal(start_date)} AND created_date < {timestamp_literal(end_date + timedelta(1))}"


def _aggregate_vault_shipments(vault: Vault, predicate: str) -> DataFrame:
    """Aggregate shipments by day, warehouse and order, with a null key for those without an order.

    A late shipment is attributed to only one of its orders.
    """
    shipment_orders = vault.read(model.LINK_SHIPMENT_ORDER).select(_SHIPMENT, _ORDER)
    first_orders = shipment_orders.groupBy(_SHIPMENT).agg(
        expr(f"min({_ORDER}) AS first_order")
    )
    shipment_warehouses = vault.read(model.LINK_SHIPMENT_WAREHOUSE).select(
        _SHIPMENT, _WAREHOUSE
    )
    shipments = (
        vault.current(model.SAT_SHIPMENT_DETAILS)
        .filter(predicate)
        .join(first_orders, _SHIPMENT, "left")
        .join(shipment_warehouses, _SHIPMENT, "left")
    )
    # Split the left join into an inner join plus the unmatched rows, because only an inner join
    # can salt a shipment with many orders.
    matched = join_dimension(shipment_orders, shipments, _SHIPMENT, "inner")
    is_late = f"{DELIVERED_LATE} AND {_ORDER} <=> first_order AS is_late"
    flagged_shipments = union_all(
        [matched, shipments.filter("first_order IS NULL")]
    ).selectExpr("*", is_late)
    return _aggregate_shipments_by_order(flagged_shipments, _WAREHOUSE, _ORDER).drop(
        "dispatch_times"
    )


def _compute_order_weights(
    items: DataFrame, order_users: DataFrame, quantities: DataFrame
) -> DataFrame:
    """Compute each order's line count (items x customers) and total quantity across those lines."""
    count_dfs = [
        items.selectExpr(_ORDER, "1 AS items"),
        order_users.selectExpr(_ORDER, "1 AS customers"),
    ]
    return (
        union_all([*count_dfs, quantities])
        .groupBy(_ORDER)
        .agg(
            expr("nvl(sum(items), 1) * nvl(sum(customers), 1) AS lines"),
            expr("sum(quantity) * nvl(sum(customers), 1) AS quantity"),
        )
    )


def from_vault(vault: Vault, period: tuple[date, date] | None = None) -> DataFrame:
    """Build the mart from the vault, optionally limited to an inclusive date range.

    Links retain all historical relationships, so a reassigned shipment counts toward both
    warehouses, and a reassigned order counts toward both customers.
    """
    group_keys = ["shipment_date", _WAREHOUSE]
    predicate = _created_between_sql(*period) if period else "created_date IS NOT NULL"
    shipment_totals = materialize(_aggregate_vault_shipments(vault, predicate))
    order_dfs = [
        vault.read(model.LINK_ORDER_ITEM).select(_ORDER),
        vault.read(model.LINK_ORDER_USER).select(_ORDER, _USER),
        vault.current(model.SAT_ORDER_ITEM_DETAILS).select(_ORDER, "quantity"),
    ]
    if period:
        order_keys = shipment_totals.select(_ORDER).distinct()
        order_dfs = [df.join(order_keys, _ORDER, "left_semi") for df in order_dfs]
    items, order_users, quantities = order_dfs

    customer_counts = count_reachable(
        shipment_totals.select(*group_keys, _ORDER), order_users, _ORDER, "customers"
    )
    weighted = shipment_totals.join(
        _compute_order_weights(items, order_users, quantities), _ORDER, "left"
    )
    measures = (
        union_all([weighted, customer_counts])
        .groupBy(*group_keys)
        .agg(
            *_line_weighted_aggregates(_ORDER),
            expr("nvl(sum(customers), 0) AS unique_customers_count"),
        )
    )
    codes = vault.read(model.HUB_WAREHOUSE).select(_WAREHOUSE, "warehouse_code")
    names = vault.current(model.SAT_WAREHOUSE_DETAILS).select(
        _WAREHOUSE, "warehouse_name"
    )
    return _build_mart_rows(
        measures.join(codes, _WAREHOUSE, "left").join(names, _WAREHOUSE, "left")
    )


def _aggregate_export_shipments(shipments: DataFrame) -> DataFrame:
    flagged_shipments = shipments.selectExpr(
        "*", "origin_warehouse_code AS warehouse_code", f"{DELIVERED_LATE} AS is_late"
    )
    return _aggregate_shipments_by_order(
        flagged_shipments, "warehouse_code", "order_external_id"
    )


def _aggregate_and_join_orders(
    shipments: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    order_weights = items.groupBy("order_external_id").agg(
        expr("count(*) AS lines"), expr("sum(quantity) AS quantity")
    )
    order_headers = orders.select("order_external_id", "user_external_id", "order_date")
    return (
        _aggregate_export_shipments(shipments)
        .join(order_weights, "order_external_id", "left")
        .join(order_headers, "order_external_id", "left")
    )


def from_exports(
    shipments: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Build the mart from exports, where each shipment has one warehouse, order and customer."""
    measures = (
        _aggregate_and_join_orders(
            shipments, orders, deduplicate_exported_items(order_items)
        )
        .groupBy(*DATE_WAREHOUSE_KEYS)
        .agg(
            *_line_weighted_aggregates("order_external_id"),
            expr("count(DISTINCT user_external_id) AS unique_customers_count"),
        )
    )
    return _build_mart_rows(measures.join(warehouses, "warehouse_code", "left"))


def build_for_date_range(
    start_date: date,
    end_date: date,
    shipments: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Build the mart for an inclusive date range, shuffling only the orders shipped in it."""
    shipments_in_range = shipments.filter(_created_between_sql(start_date, end_date))
    order_keys = materialize(shipments_in_range.select("order_external_id").distinct())
    return from_exports(
        shipments_in_range,
        orders.join(order_keys, "order_external_id", "left_semi"),
        join_dimension(
            order_items,
            order_keys,
            "order_external_id",
            "left_semi",
            salt_by="order_item_id",
        ),
        warehouses,
    )


def compute_unweighted_metrics(
    shipments: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute delivery metrics without line weighting, counting each shipment and order once."""
    avg_processing_sql = _avg_minutes_sql("sum(micros)", "sum(dispatched)")
    avg_lead_time_sql = _avg_minutes_sql(
        f"sum(dispatch_times - {micros_between(EPOCH, 'order_date')} * dispatched)",
        "sum(IF(order_date IS NULL, 0, dispatched))",
    )
    return (
        _aggregate_and_join_orders(shipments, orders, order_items)
        .groupBy(*DATE_WAREHOUSE_KEYS)
        .agg(
            expr("sum(shipments) AS shipment_count"),
            expr("count(*) AS order_count"),
            expr("nvl(sum(quantity), 0) AS total_order_qty"),
            expr(f"{avg_processing_sql} AS avg_processing_time_min"),
            expr(f"{avg_lead_time_sql} AS avg_order_to_dispatch_min"),
            expr("count_if(late > 0) AS delayed_orders_count"),
            expr("count(DISTINCT user_external_id) AS unique_customers_count"),
        )
    )


def rank_warehouses_by_day(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Rank warehouses by order count within each day, latest day first."""
    rank_window = (
        "OVER (PARTITION BY shipment_date ORDER BY order_count DESC, warehouse_code)"
    )
    return (
        _aggregate_export_shipments(shipments)
        .groupBy(*DATE_WAREHOUSE_KEYS)
        .agg(expr("count(*) AS order_count"), expr("sum(late) AS delayed_orders_count"))
        .join(warehouses, "warehouse_code", "left")
        .selectExpr(
            *DATE_WAREHOUSE_KEYS,
            "nvl(warehouse_name, warehouse_code) AS warehouse_name",
            f"row_number() {rank_window} AS position",
            "order_count",
            "delayed_orders_count",
        )
        .orderBy(desc("shipment_date"), "position")
    )
