"""Order and shipment logistics jobs: durations, routes, approximate aggregates and delay risk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.analytics import flows, sketches
from strongroom.analytics.predictions import predict_late_delivery
from strongroom.model.sources import (
    ORDER_STATUS_HISTORY,
    ORDERS,
    SHIPMENT_MOVEMENTS,
    SHIPMENTS,
    WAREHOUSES,
)
from strongroom.plans.calendar import MODEL_CUTOFF
from strongroom.sources.exports import read_export, read_exports
from strongroom.storage.published import PublishedTable
from strongroom.storage.scratch import resolve_output_dir


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and the time spent in each status."""
    return flows.summarize_status_durations(
        read_export(spark, data_dir, ORDER_STATUS_HISTORY)
    )


def shipment_transit_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume and transit time between locations from shipment scan events."""
    return flows.summarize_transit_legs(
        read_export(spark, data_dir, SHIPMENT_MOVEMENTS)
    )


def warehouse_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations reachable from each warehouse via observed routes, with minimum leg counts."""
    exports = read_exports(spark, data_dir, [SHIPMENT_MOVEMENTS, WAREHOUSES])
    return flows.compute_warehouse_reachability(*exports.values())


def approx_unique_customers_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write customer sketches per day and warehouse, then roll up approximate distinct counts."""
    exports = read_exports(spark, data_dir, [SHIPMENTS, ORDERS])
    table = PublishedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/daily_customer_sketches"
    )
    table.replace(sketches.build_daily_customer_sketches(*exports.values()))
    return sketches.estimate_unique_customers(table.read())


def approx_processing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of processing time for each warehouse."""
    return sketches.estimate_processing_percentiles(
        read_export(spark, data_dir, SHIPMENTS)
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Predict whether a shipment will be late, using features available when it is created."""
    exports = read_exports(spark, data_dir, [SHIPMENTS, ORDERS])
    return predict_late_delivery(*exports.values(), cutoff)
