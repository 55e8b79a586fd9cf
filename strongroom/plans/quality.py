"""Data quality jobs that report issues without modifying any data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.analytics.sketches import find_heavy_hitters
from strongroom.model.sources import (
    ORDER_ITEMS,
    ORDER_STATUS_HISTORY,
    ORDERS,
    SHIPMENT_MOVEMENTS,
    SHIPMENTS,
)
from strongroom.quality import changes, exports
from strongroom.sources.change_log import read_change_log
from strongroom.sources.exports import read_export, read_exports

# Join keys that are known to be skewed.
_MONITORED_KEYS = {
    ORDER_ITEMS: "product_sku",
    ORDERS: "user_external_id",
    SHIPMENTS: "origin_warehouse_code",
}


def dq_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming changes against the NOT NULL constraints of all twelve tables."""
    return changes.check_required_columns(read_change_log(spark, data_dir))


def dq_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in incoming changes that fall outside their declared range."""
    return changes.find_range_violations(read_change_log(spark, data_dir))


def dq_shipment_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipment versions whose destination does not match their destination type."""
    return changes.find_destination_violations(read_change_log(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows with duplicate vault keys, where a load would keep only one row per key."""
    tables = [ORDER_ITEMS, ORDER_STATUS_HISTORY, SHIPMENT_MOVEMENTS]
    return exports.find_duplicate_keys(read_exports(spark, data_dir, tables))


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys within and across the three source systems."""
    return exports.find_orphan_references(read_exports(spark, data_dir))


def dq_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each string column against the maximum length allowed by the vault's consumers."""
    return exports.check_column_widths(read_exports(spark, data_dir))


def dq_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total or subtotal does not match their component amounts and line items."""
    orders = read_export(spark, data_dir, ORDERS)
    return exports.find_order_total_mismatches(
        orders, read_export(spark, data_dir, ORDER_ITEMS)
    )


def dq_status_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each order's status transitions are contiguous and end in its current status."""
    history = read_export(spark, data_dir, ORDER_STATUS_HISTORY)
    return exports.find_status_chain_breaks(
        history, read_export(spark, data_dir, ORDERS)
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys with at least ``share`` of the rows in the change log or a link's source."""
    key_dfs = {
        "change_events.message_key": read_change_log(spark, data_dir).select(
            "message_key"
        )
    }
    for table, column in _MONITORED_KEYS.items():
        key_dfs[f"{table.export}.{column}"] = read_export(
            spark, data_dir, table
        ).select(column)
    return find_heavy_hitters(key_dfs, share)
