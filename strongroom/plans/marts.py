"""Jobs that refresh the purchase and delivery marts and build related reports.

A daily run first loads the vault tables its mart depends on. ``since`` limits the load to messages
that arrived at or after that time; ``skip_load`` skips it, for use when the loader service is
running. Both options require a prior full load of those tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.sql import timestamp_literal
from strongroom.marts import deliveries, purchases
from strongroom.marts.deliveries import DELIVERY_MART
from strongroom.marts.purchases import PURCHASE_MART
from strongroom.marts.refresh import (
    find_id_collisions,
    refresh_mart,
    refresh_date_range,
    read_or_build_mart,
)
from strongroom.marts.totals import PurchaseTotals, revisions_to_changes
from strongroom.model.sources import (
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    WAREHOUSES,
)
from strongroom.model.vault import VaultTable
from strongroom.operators.frames import union_all
from strongroom.plans.calendar import BUSINESS_DATE, YEAR_END_CLOSE
from strongroom.sources.change_log import read_change_log, split_by_arrival
from strongroom.sources.exports import read_export, read_exports
from strongroom.storage.scratch import resolve_output_dir
from strongroom.vault.load import VaultLoader
from strongroom.vault.store import Vault

# Source columns that each kind of mart ID is derived from, as (ID kind, table, column).
_ID_SOURCES = (
    ("product", PRODUCTS, "product_sku"),
    ("product", ORDER_ITEMS, "product_sku"),
    ("supplier", PRODUCTS, "brand"),
    ("supplier", ORDER_ITEMS, "product_brand_snapshot"),
    ("warehouse", WAREHOUSES, "warehouse_code"),
    ("warehouse", SHIPMENTS, "origin_warehouse_code"),
)


def _load_vault_changes(
    vault: Vault,
    tables: Sequence[VaultTable],
    data_dir: str,
    since: datetime | None,
    skip_load: bool,
) -> None:
    if since or skip_load:
        vault.require(tables)
    if not skip_load:
        change_log = read_change_log(vault.spark, data_dir, since)
        VaultLoader(vault, tables, placeholders=True).load_changes(change_log)


def purchase_analytics_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime | None = None,
    skip_load: bool = False,
) -> DataFrame:
    """Run the daily purchase mart refresh: load its vault tables, then overwrite the mart."""
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    _load_vault_changes(vault, purchases.VAULT_INPUTS, data_dir, since, skip_load)
    return refresh_mart(PURCHASE_MART, purchases.from_vault(vault), vault.path)


def purchase_analytics_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the purchase mart with the full history from the exports."""
    exports = read_exports(spark, data_dir, [ORDER_ITEMS, ORDERS, PRODUCTS])
    mart_df = purchases.build_from_exports(*exports.values())
    return refresh_mart(PURCHASE_MART, mart_df, resolve_output_dir(spark, out_dir))


def purchase_analytics_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_from: datetime = YEAR_END_CLOSE,
) -> DataFrame:
    """Apply messages from ``batch_from`` onward to the purchase totals built from earlier ones.

    Only dates with changes are rewritten. Returns the changed rows.
    """
    totals = PurchaseTotals(spark, resolve_output_dir(spark, out_dir))
    initial_df, incremental_df = split_by_arrival(
        read_change_log(spark, data_dir), batch_from
    )
    if not totals.table.exists():
        totals.build(initial_df)
    revisions = totals.revisions(incremental_df)
    totals.apply(revisions)
    return revisions_to_changes(revisions)


def purchase_top_products(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return each day's top products by amount, latest day first."""
    order_items = read_export(spark, data_dir, ORDER_ITEMS)
    return purchases.get_daily_top_products(
        order_items, read_export(spark, data_dir, ORDERS), size
    )


def warehouse_delivery_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime | None = None,
    skip_load: bool = False,
) -> DataFrame:
    """Run the daily delivery mart refresh: load its vault tables, then overwrite the mart."""
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    _load_vault_changes(vault, deliveries.VAULT_INPUTS, data_dir, since, skip_load)
    return refresh_mart(DELIVERY_MART, deliveries.from_vault(vault), vault.path)


def warehouse_delivery_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    business_date: date = BUSINESS_DATE,
    look_back_days: int = 7,
    first_load_until: datetime = datetime(2025, 1, 4),
) -> DataFrame:
    """Refresh the delivery mart for a business date and its lookback window, and return the mart.

    Files for other dates are not rewritten. If the mart does not exist, it is first built from
    shipments last updated before ``first_load_until``.
    """
    output_path = resolve_output_dir(spark, out_dir)
    tables = [SHIPMENTS, ORDERS, ORDER_ITEMS, WAREHOUSES]
    shipments, *other_exports = read_exports(spark, data_dir, tables).values()
    initial_shipments = shipments.filter(
        f"updated_at < {timestamp_literal(first_load_until)}"
    )
    build_initial_mart = partial(
        deliveries.from_exports, initial_shipments, *other_exports
    )
    mart_df = read_or_build_mart(DELIVERY_MART, spark, output_path, build_initial_mart)

    date_range = business_date - timedelta(look_back_days), business_date
    updates_df = deliveries.build_for_date_range(*date_range, shipments, *other_exports)
    return refresh_date_range(
        DELIVERY_MART, mart_df, updates_df, output_path, *date_range
    )


def warehouse_delivery_vault_daily(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    business_date: date = date(2025, 1, 2),
    look_back_days: int = 7,
    since: datetime = YEAR_END_CLOSE,
    skip_load: bool = False,
) -> DataFrame:
    """Refresh the delivery mart from the stored vault for a business date and its lookback window.

    Files for other dates are not rewritten, even if stale. If the mart does not exist, it is first
    built in full from messages that arrived before ``since``.
    """
    vault = Vault(spark, resolve_output_dir(spark, out_dir))

    def build_initial_mart() -> DataFrame:
        if not skip_load:
            initial_df, _ = split_by_arrival(read_change_log(spark, data_dir), since)
            VaultLoader(vault, deliveries.VAULT_INPUTS, placeholders=True).load_changes(
                initial_df
            )
        vault.require(deliveries.VAULT_INPUTS)
        return deliveries.from_vault(vault)

    mart_df = read_or_build_mart(DELIVERY_MART, spark, vault.path, build_initial_mart)
    _load_vault_changes(vault, deliveries.VAULT_INPUTS, data_dir, since, skip_load)
    date_range = business_date - timedelta(look_back_days), business_date
    updates_df = deliveries.from_vault(vault, date_range)
    return refresh_date_range(
        DELIVERY_MART, mart_df, updates_df, vault.path, *date_range
    )


def warehouse_delivery_by_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery metrics counting each shipment once, regardless of its order item count."""
    exports = read_exports(spark, data_dir, [SHIPMENTS, ORDERS, ORDER_ITEMS])
    return deliveries.compute_unweighted_metrics(*exports.values())


def warehouse_daily_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouses by order count within each day, latest day first."""
    exports = read_exports(spark, data_dir, [SHIPMENTS, WAREHOUSES])
    return deliveries.rank_warehouses_by_day(*exports.values())


def mart_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs, brands and warehouse codes whose IDs collide and can cause duplicate mart keys."""
    return find_id_collisions(
        union_all(
            read_export(spark, data_dir, table).selectExpr(
                f"'{id_kind}' AS id_kind", f"{column} AS source_text"
            )
            for id_kind, table, column in _ID_SOURCES
        )
    )
