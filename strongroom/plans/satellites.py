"""Jobs that each load one satellite from the change log and return its full history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.model import vault as model
from strongroom.model.vault import Satellite
from strongroom.plans.calendar import EXPORT_TIME
from strongroom.sources.change_log import read_change_log
from strongroom.sources.exports import read_exports
from strongroom.storage.scratch import resolve_output_dir
from strongroom.vault.load import VaultLoader
from strongroom.vault.store import Vault


def _load(
    spark: SparkSession, data_dir: str, out_dir: str | None, satellite: Satellite
) -> DataFrame:
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    loader = VaultLoader(vault, [satellite], set_aside=satellite.event_time is not None)
    loader.load_changes(read_change_log(spark, data_dir))
    return vault.publish(satellite) if satellite.changes_only else vault.read(satellite)


def _load_with_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    satellite: Satellite,
    export_time: datetime,
) -> DataFrame:
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    exports = read_exports(spark, data_dir, [satellite.table])
    loader = VaultLoader(vault, [satellite], set_aside=True)
    loader.load_with_exports(read_change_log(spark, data_dir), exports, export_time)
    return vault.read(satellite)


def sat_user_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the version history of each user account."""
    return _load(spark, data_dir, out_dir, model.SAT_USER_DETAILS)


def sat_user_address_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the version history of each address. An owner change also creates a new version."""
    return _load(spark, data_dir, out_dir, model.SAT_USER_ADDRESS_DETAILS)


def sat_order_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the version history of each order's status, delivery and payment details."""
    return _load(spark, data_dir, out_dir, model.SAT_ORDER_DETAILS)


def sat_order_financial(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load order amounts, with a new row only when the amounts or their validity change."""
    return _load(spark, data_dir, out_dir, model.SAT_ORDER_FINANCIAL)


def sat_order_item_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the version history of each order-product pair. Items sharing a pair are not summed."""
    return _load(spark, data_dir, out_dir, model.SAT_ORDER_ITEM_DETAILS)


def sat_product_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each product's description history. A price change also creates a new version."""
    return _load(spark, data_dir, out_dir, model.SAT_PRODUCT_DETAILS)


def sat_product_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load product prices, with a new row only when the price or its validity changes."""
    return _load(spark, data_dir, out_dir, model.SAT_PRODUCT_PRICE)


def sat_shipment_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the version history of each shipment's status, size and dates."""
    return _load(spark, data_dir, out_dir, model.SAT_SHIPMENT_DETAILS)


def sat_warehouse_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the version history of each warehouse."""
    return _load(spark, data_dir, out_dir, model.SAT_WAREHOUSE_DETAILS)


def sat_pickup_point_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the version history of each pickup point."""
    return _load(spark, data_dir, out_dir, model.SAT_PICKUP_POINT_DETAILS)


def sat_user_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load one status change per user and timestamp.

    Records with a missing timestamp or status are quarantined.
    """
    return _load(spark, data_dir, out_dir, model.SAT_USER_STATUS_HISTORY)


def sat_shipment_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load one status change per shipment and timestamp.

    Records with a missing timestamp or status are quarantined.
    """
    return _load(spark, data_dir, out_dir, model.SAT_SHIPMENT_STATUS_HISTORY)


def sat_order_status_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Load one status change per order and timestamp, preferring the export over the change log."""
    satellite = model.SAT_ORDER_STATUS_HISTORY
    return _load_with_export(spark, data_dir, out_dir, satellite, export_time)


def sat_shipment_movement_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Load one scan event per shipment and timestamp, preferring the export over the change log."""
    satellite = model.SAT_SHIPMENT_MOVEMENT_DETAILS
    return _load_with_export(spark, data_dir, out_dir, satellite, export_time)
