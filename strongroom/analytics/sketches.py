"""Approximate aggregations using bounded-size sketches, built per task and merged losslessly."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from strongroom.functions.measures import micros_between, minutes
from strongroom.operators.frames import union_all

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_LOG_BUCKETS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# A frequent-items sketch with n counters has a count error below 3.5 / n of the total row count.
_COUNTERS_PER_REPORTED_VALUE = 20
# Pre-merge sketches in this many groups so that no single task receives all of them.
_MERGE_GROUPS = 64


def build_daily_customer_sketches(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the shipment count and a HyperLogLog sketch of customers per day and warehouse.

    Shipments with no matching order are excluded.
    """
    shipment_counts = shipments.groupBy(
        expr("DATE(created_date) AS shipment_date"),
        expr("origin_warehouse_code AS warehouse_code"),
        "order_external_id",
    ).count()
    # Hash the id to reduce shuffle size and because sketches ignore empty strings.
    order_customers = orders.selectExpr(
        "order_external_id", "xxhash64(user_external_id) AS customer"
    )
    return (
        shipment_counts.join(order_customers, "order_external_id")
        .groupBy("shipment_date", "warehouse_code")
        .agg(
            expr("sum(count) AS shipment_count"),
            expr(f"hll_sketch_agg(customer, {_LOG_BUCKETS}) AS customers"),
        )
    )


def estimate_unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by warehouse and month, by warehouse, by month, and overall."""
    measures = (
        expr("sum(shipment_count) AS shipment_count"),
        expr("hll_union_agg(customers) AS customers"),
    )
    grains = "array('warehouse_month', 'warehouse', 'month', 'total')"
    return (
        sketches.withColumn("shipment_month", trunc("shipment_date", "month"))
        .groupBy("warehouse_code", "shipment_month")
        .agg(*measures)
        .cube("warehouse_code", "shipment_month")
        .agg(*measures, expr(f"{grains}[CAST(grouping_id() AS INT)] AS grain"))
        .selectExpr(
            "grain",
            "warehouse_code",
            "shipment_month",
            "shipment_count",
            "hll_sketch_estimate(customers) AS approx_customers",
        )
    )


def estimate_processing_percentiles(shipments: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of the minutes from creation to dispatch for each warehouse."""
    processing_minutes = minutes(micros_between("created_date", "dispatched_date"))
    return (
        shipments.filter("dispatched_date IS NOT NULL")
        .groupBy(expr("origin_warehouse_code AS warehouse_code"))
        .agg(
            expr("count(*) AS shipment_count"),
            expr(
                f"percentile_approx({processing_minutes}, array(0.5, 0.9, 0.99), {_RANK_ACCURACY}) AS at"
            ),
        )
        .selectExpr(
            "* EXCEPT (at)", "at[0] AS p50_min", "at[1] AS p90_min", "at[2] AS p99_min"
        )
    )


def find_heavy_hitters(columns: Mapping[str, DataFrame], min_share: float) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null rows.

    ``columns`` maps names to single-column DataFrames. Runs in one pass and shuffles only one
    sketch per task, regardless of cardinality. The threshold is 25% below ``min_share`` so that
    sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    max_items = ceil(1 / threshold)
    sketch_expr = (
        f"approx_top_k_accumulate(value, {max_items * _COUNTERS_PER_REPORTED_VALUE})"
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch), {max_items})"

    def find_frequent_values(name: str, column_df: DataFrame) -> DataFrame:
        return (
            column_df.toDF("value")
            .filter("value IS NOT NULL")
            .groupBy(expr(f"spark_partition_id() % {_MERGE_GROUPS}"))
            .agg(expr(f"{sketch_expr} AS sketch"), expr("count(*) AS rows"))
            .groupBy(expr(f"'{name}' AS key_column"))
            .agg(expr(f"{top_k_expr} AS top"), expr("sum(rows) AS total_rows"))
            .selectExpr(
                "key_column", "inline(top) AS (key_value, approx_rows)", "total_rows"
            )
            .filter(f"approx_rows >= {threshold} * total_rows")
        )

    return union_all(
        find_frequent_values(name, column_df) for name, column_df in columns.items()
    )
