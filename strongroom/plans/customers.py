"""Customer and order jobs: cohort analysis, retention, order numbering and sample data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.analytics import cohorts
from strongroom.analytics.predictions import predict_repeat_purchase
from strongroom.catalog import COHORT_VIEW, define_cohort_view, sql
from strongroom.functions.sql import timestamp_literal
from strongroom.ingest.load import SourceStore, seed_table
from strongroom.model.sources import ORDERS, SHIPMENTS, USERS
from strongroom.operators.frames import create_empty_df, union_all
from strongroom.plans.calendar import EXPORT_TIME, MODEL_CUTOFF, REPORT_YEAR
from strongroom.sources.exports import read_export
from strongroom.sources.generator import cohort_orders, number_orders
from strongroom.storage.scratch import materialize, resolve_output_dir

_FIRST_SIX_PERIODS_QUERY = f"""
    SELECT cohort_month, cohort_size, {", ".join(f"period_{n}_pct" for n in range(6))},
        total_cohort_revenue, avg_revenue_per_customer
    FROM {COHORT_VIEW}"""


def cohort_report(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    skip_cancelled: bool = False,
) -> DataFrame:
    """Return retention and revenue for the year's monthly cohorts.

    Also registers the result as the ``cohort_report`` temp view.
    """
    orders = read_export(spark, data_dir, ORDERS)
    report = cohorts.build_cohort_report(
        orders.filter(cohorts.NOT_CANCELLED) if skip_cancelled else orders, year
    )
    report.createOrReplaceTempView(COHORT_VIEW)
    return report


def cohort_view_consumer_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = REPORT_YEAR,
    first_load_until: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Define the cohort report as a persistent view and query it after each of two order loads.

    Reading 1 covers only the orders created before ``first_load_until``; reading 2 covers all
    orders. Each query runs in a new session that is given only the storage path.
    """
    store = SourceStore(spark, resolve_output_dir(spark, out_dir))
    define_cohort_view(spark, store.path, year)
    orders = read_export(spark, data_dir, ORDERS)
    results = []
    initial_orders = orders.filter(
        f"created_at < {timestamp_literal(first_load_until)}"
    )
    for load_number, batch_df in enumerate((initial_orders, orders), start=1):
        seed_table(store, ORDERS, batch_df)
        consumer_df = sql(spark.newSession(), store.path, _FIRST_SIX_PERIODS_QUERY)
        main_session_df = create_empty_df(spark, consumer_df.schema).union(consumer_df)
        results.append(
            materialize(main_session_df.selectExpr(f"{load_number} AS reading", "*"))
        )
    return union_all(results)


def cohort_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cohort and summarize their activity and revenue to date."""
    return cohorts.build_customer_summary(read_export(spark, data_dir, ORDERS))


def cohort_retention_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full retention triangle across all years, one row per cohort and period."""
    return cohorts.build_retention_triangle(read_export(spark, data_dir, ORDERS))


def cohort_true_revenue(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute revenue from each cohort's own customers, by period and cumulative per customer."""
    return cohorts.compute_cohort_revenue(read_export(spark, data_dir, ORDERS), year)


def cohort_retention_by_first_delivery(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare retention between customers whose first order was delivered late and the rest."""
    orders = read_export(spark, data_dir, ORDERS)
    shipments = read_export(spark, data_dir, SHIPMENTS)
    return cohorts.compute_retention_by_first_delivery(orders, shipments, year)


def cohort_retention_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential decay to each cohort's retention and forecast its twelfth month."""
    return cohorts.fit_retention_decay(read_export(spark, data_dir, ORDERS))


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = MODEL_CUTOFF,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict which customers will order again, based on their orders before ``cutoff``."""
    return predict_repeat_purchase(
        read_export(spark, data_dir, ORDERS), cutoff, horizon_days
    )


def order_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless sequence numbers to all orders, sorted by order date and customer."""
    orders = read_export(spark, data_dir, ORDERS)
    numbered_df = number_orders(
        orders.select("order_external_id", "order_date", "user_external_id")
    )
    return numbered_df.select("order_external_id", "sequence_no", "new_order_number")


def generate_cohort_orders(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    created_at: datetime = EXPORT_TIME,
    seed: int = 0,
) -> DataFrame:
    """Generate a year of sample orders for all accounts, with exponentially decaying retention."""
    return cohort_orders(read_export(spark, data_dir, USERS), year, created_at, seed)
