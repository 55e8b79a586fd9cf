"""Customer cohort analysis. A customer's cohort is the calendar month of their first order.

A *period* is the number of calendar months since the cohort month. Orders are first aggregated per
customer, or per customer and month, so high-volume customers such as resellers count only once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from strongroom.functions.measures import (
    DELIVERED_LATE,
    money_sum,
    month_number,
    month_start,
    percentage,
    rounded_ratio,
)
from strongroom.functions.sql import timestamp_literal
from strongroom.operators.frames import union_all

CUSTOMER_KEY = "user_external_id"
MONTHS = 12
NOT_CANCELLED = "status != 'cancelled'"

_ORDER_MONTH = month_number("order_date")
_COHORT_MONTH = f"{month_start('cohort')} AS cohort_month"
_FIRST_ORDER = "min(struct(order_date, order_external_id))"


def _ordered_before_year(year: int) -> str:
    return f"order_date < {timestamp_literal(date(year, 1, 1))}"


def _active_months_bitmask(year: int) -> Column:
    """Aggregate the months of ``year`` that have orders into a bitmask, with January as bit 0.

    The input must not contain orders placed after ``year``.
    """
    return expr(
        f"bit_or(IF({_ordered_before_year(year)}, 0, shiftleft(1, month(order_date) - 1))) AS months"
    )


def _latest_month(orders: DataFrame) -> Column:
    return orders.selectExpr(month_number("max(order_date)")).scalar()


def get_yearly_activity(orders: DataFrame, year: int) -> DataFrame:
    """Return each customer's ``cohort`` month number and active ``months`` bitmask for the year."""
    return (
        orders.filter(_ordered_before_year(year + 1))
        .groupBy(CUSTOMER_KEY)
        .agg(expr(f"min({_ORDER_MONTH}) AS cohort"), _active_months_bitmask(year))
    )


def explode_active_periods(activity: DataFrame, year: int) -> DataFrame:
    """Filter to the year's cohorts and explode ``months`` into one row per active ``period``."""
    return (
        activity.filter(f"cohort div {MONTHS} = {year}")
        .selectExpr(
            "*", f"explode(sequence(0, {MONTHS - 1} - cohort % {MONTHS})) AS period"
        )
        .filter(f"getbit(months, cohort % {MONTHS} + period) = 1")
    )


def with_retention(
    active_counts: DataFrame, *segment_columns: str, size: str = "cohort_size"
) -> DataFrame:
    """Add cohort size (active customers in period 0) and retention percentage to the counts."""
    partition_by = ", ".join(["cohort", *segment_columns])
    counts_with_size = active_counts.selectExpr(
        "*", f"max(active_customers) OVER (PARTITION BY {partition_by}) AS {size}"
    )
    return counts_with_size.selectExpr(
        _COHORT_MONTH,
        *segment_columns,
        "period",
        size,
        "active_customers",
        f"{percentage('active_customers', size)} AS retention_pct",
    )


def build_cohort_report(orders: DataFrame, year: int) -> DataFrame:
    """Return one row per cohort of the year, with revenue and retention for twelve periods.

    Only orders within the year count as activity, and periods with no orders are null. Revenue
    covers all orders in the cohort's calendar month; use :func:`compute_cohort_revenue` for revenue
    from the cohort's customers only.
    """
    cohort_members = (
        get_yearly_activity(orders, year)
        .filter(f"cohort >= {year * MONTHS}")
        .selectExpr("cohort", f"shiftright(months, cohort % {MONTHS}) AS periods")
    )
    sales = orders.filter(
        f"{_ordered_before_year(year + 1)} AND NOT {_ordered_before_year(year)}"
    ).selectExpr(f"{_ORDER_MONTH} AS cohort", "total_amount")
    active_count_exprs = [
        f"sum(IF(getbit(periods, {n}) = 1, 1, NULL)) AS active_{n}"
        for n in range(MONTHS)
    ]
    retention_exprs = [
        f"{percentage(f'active_{n}', 'cohort_size')} period_{n}_pct"
        for n in range(MONTHS)
    ]
    return (
        union_all([cohort_members, sales])
        .groupBy("cohort")
        .agg(
            expr("count(periods) AS cohort_size"),
            expr(f"{money_sum('total_amount')} AS total_cohort_revenue"),
            *map(expr, active_count_exprs),
        )
        .filter("cohort_size > 0")
        .selectExpr(
            _COHORT_MONTH,
            "cohort_size",
            *retention_exprs,
            "total_cohort_revenue",
            f"{rounded_ratio('total_cohort_revenue', 'cohort_size')} AS avg_revenue_per_customer",
        )
    )


def _aggregate_customer_months(orders: DataFrame) -> DataFrame:
    return orders.groupBy(CUSTOMER_KEY, expr(f"{_ORDER_MONTH} AS month")).agg(
        expr(f"{_FIRST_ORDER} AS first"),
        expr("max(order_date) AS last"),
        expr("count(*) AS orders"),
        expr("sum(total_amount) AS revenue"),
    )


def build_customer_summary(orders: DataFrame) -> DataFrame:
    """Return each customer's cohort, first and last order, activity and revenue."""
    return (
        _aggregate_customer_months(orders)
        .groupBy(CUSTOMER_KEY)
        .agg(
            expr(f"{month_start('min(month)')} AS cohort_month"),
            expr("min(first).order_date AS first_order_date"),
            expr("min(first).order_external_id AS first_order_id"),
            expr("max(last) AS last_order_date"),
            expr("sum(orders) AS order_count"),
            expr("INT(count(*)) AS active_months"),
            expr("max(month) - min(month) AS last_period"),
            expr(f"{money_sum('revenue')} AS revenue"),
        )
    )


def _cells(orders: DataFrame) -> DataFrame:
    """Aggregate active customers, orders and revenue by cohort and period, and add cohort size."""
    return (
        _aggregate_customer_months(orders)
        .selectExpr("*", f"min(month) OVER (PARTITION BY {CUSTOMER_KEY}) AS cohort")
        .groupBy("cohort", expr("month - cohort AS period"))
        .agg(
            expr("count(*) AS active_customers"),
            expr("sum(orders) AS order_count"),
            expr(f"{money_sum('revenue')} AS revenue"),
        )
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort) AS cohort_size"
        )
    )


def build_retention_triangle(orders: DataFrame) -> DataFrame:
    """Return retention by cohort and period through the latest order month, zero-filling gaps."""
    next_active_period = "lead(period) OVER (PARTITION BY cohort ORDER BY period)"
    return with_retention(
        _cells(orders)
        .withColumn("latest_month", _latest_month(orders))
        .selectExpr(
            "*", f"nvl({next_active_period} - 1, latest_month - cohort) AS last_idle"
        )
        .selectExpr("*", "explode(sequence(period, last_idle)) AS shown")
        .selectExpr(
            "cohort",
            "shown AS period",
            "IF(shown = period, active_customers, 0) AS active_customers",
        )
    )


def compute_cohort_revenue(orders: DataFrame, year: int) -> DataFrame:
    """Compute per-period and cumulative revenue within the year for each of its cohorts."""
    return (
        _cells(orders.filter(_ordered_before_year(year + 1)))
        .filter(f"cohort >= {year * MONTHS}")
        .selectExpr(
            "*", "sum(revenue) OVER (PARTITION BY cohort ORDER BY period) AS so_far"
        )
        .selectExpr(
            _COHORT_MONTH,
            "period",
            "cohort_size",
            "order_count",
            "revenue",
            "so_far AS cumulative_revenue",
            f"{rounded_ratio('so_far', 'cohort_size')} AS cumulative_per_customer",
        )
    )


def compute_retention_by_first_delivery(
    orders: DataFrame, shipments: DataFrame, year: int
) -> DataFrame:
    """Compute the year's retention by first-order delivery status: late, on time or unknown."""
    first_orders = (
        orders.filter(f"{NOT_CANCELLED} AND {_ordered_before_year(year + 1)}")
        .groupBy(CUSTOMER_KEY)
        .agg(
            expr(f"min({_ORDER_MONTH}) AS cohort"),
            expr(f"{_FIRST_ORDER}.order_external_id AS order_external_id"),
            _active_months_bitmask(year),
        )
    )
    outcomes = shipments.groupBy("order_external_id").agg(
        expr(f"max({DELIVERED_LATE}) AS late")
    )
    delivery_status = (
        "CASE late WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'unknown' END"
    )
    # An order can be the first order of at most one customer, so this join is one-to-one.
    active_counts = (
        explode_active_periods(
            first_orders.join(outcomes, "order_external_id", "left"), year
        )
        .groupBy("cohort", expr(f"{delivery_status} AS first_delivery"), "period")
        .agg(expr("count(*) AS active_customers"))
    )
    return with_retention(active_counts, "first_delivery", size="group_size")


def fit_retention_decay(orders: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit log retention against period by least squares per cohort, and predict period 12.

    Excludes period 0, where retention is always 100%, and the latest month, which may be partial.
    """
    return (
        _cells(orders)
        .withColumn("latest_month", _latest_month(orders))
        .filter("period > 0 AND cohort + period < latest_month")
        .selectExpr("*", "ln(active_customers / cohort_size) AS log_share")
        .groupBy("cohort", "cohort_size")
        .agg(
            expr("INT(count(*)) AS points"),
            expr("regr_intercept(log_share, period) AS intercept"),
            expr("regr_slope(log_share, period) AS slope"),
        )
        .filter(f"points >= {min_points}")
        .selectExpr(
            _COHORT_MONTH,
            "cohort_size",
            "points",
            "exp(intercept) AS amplitude",
            "exp(slope) AS monthly_factor",
            f"exp(intercept + {MONTHS} * slope) AS period_12_share",
        )
    )
