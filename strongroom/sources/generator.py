"""Generate synthetic orders with a known retention curve, for demos and for testing reports.

Every random value is a hash of the seed, the row and the field being sampled, so the output is
deterministic across clusters, partitionings and retries.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.sql import timestamp_literal
from strongroom.model.sources import MONEY, ORDERS
from strongroom.operators.numbering import add_global_row_number

# A customer orders m months after their first order with probability exp(-m / DECAY_MONTHS).
DECAY_MONTHS = 3
DELIVERY_DAYS = 3
# Uniformly distributed amounts: column -> (min, max).
AMOUNT_RANGES = {
    "subtotal": (20, 270),
    "tax_amount": (0, 25),
    "shipping_cost": (0, 20),
    "discount_amount": (0, 15),
}
# Binary categorical columns: column -> (probability of primary value, primary, alternative).
CHOICES = {
    "status": (0.92, "completed", "cancelled"),
    "delivery_type": (0.7, "standard", "express"),
    "payment_method": (0.5, "credit_card", "paypal"),
    "payment_status": (0.97, "paid", "pending"),
}
_MINUTES_IN_SHORTEST_MONTH = 28 * 24 * 60


def _digest_sql(salt: str) -> str:
    return f"md5(concat(subject, '|{salt}'))"


def _uuid_sql(salt: str) -> str:
    return f"regexp_replace({_digest_sql(salt)}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"


def _uniform_sql(salt: str) -> str:
    """Build SQL for a uniform sample in [0, 1) determined by ``salt`` and the row's ``subject``."""
    return f"(DOUBLE(conv(left({_digest_sql(salt)}, 8), 16, 10)) / {2**32})"


def _random_amount_sql(salt: str, min_amount: int, max_amount: int) -> str:
    cents = f"{100 * min_amount} + floor({_uniform_sql(salt)} * {100 * (max_amount - min_amount)} + 0.5)"
    return f"CAST(0.01 * ({cents}) AS {MONEY})"


def number_orders(orders: DataFrame) -> DataFrame:
    """Add a gapless ``sequence_no`` by date, customer and ID, and derive ``new_order_number``."""
    sort_cols = ["order_date", "user_external_id", "order_external_id"]
    padded_sequence = (
        "lpad(STRING(sequence_no), greatest(8, length(STRING(sequence_no))), '0')"
    )
    numbered_orders = add_global_row_number(orders, sort_cols, "sequence_no")
    return numbered_orders.selectExpr(
        "*", f"concat('ORD-', {padded_sequence}) AS new_order_number"
    )


def generate_customers(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    row_seeds = spark.range(count).selectExpr(f"concat('{seed}|', id) AS subject")
    return row_seeds.selectExpr(f"{_uuid_sql('customer')} AS user_external_id")


def _generate_purchases(customers: DataFrame, year: int, seed: int) -> DataFrame:
    """Generate order IDs and dates. ``subject`` seeds later sampling per customer and month."""
    minute_offset = f"INT({_uniform_sql('minute')} * {_MINUTES_IN_SHORTEST_MONTH})"
    month_start = f"make_timestamp_ntz({year}, month, 1, 0, 0, 0)"
    return (
        customers.selectExpr(
            "user_external_id", f"concat('{seed}|', user_external_id) AS subject"
        )
        .selectExpr("*", f"1 + INT({_uniform_sql('cohort')} * 12) AS first_month")
        .selectExpr("*", "explode(sequence(first_month, 12)) AS month")
        .selectExpr("* EXCEPT (subject)", "concat(subject, '|', month) AS subject")
        .filter(f"{_uniform_sql('buys')} < exp((first_month - month) / {DECAY_MONTHS})")
        .selectExpr(
            "user_external_id",
            "subject",
            f"{_uuid_sql('order')} AS order_external_id",
            f"timestampadd(MINUTE, {minute_offset}, {month_start}) AS order_date",
        )
    )


def cohort_orders(
    customers: DataFrame, year: int, created_at: datetime, seed: int = 0
) -> DataFrame:
    """Generate rows of the orders table for the given ``user_external_id`` values.

    Each customer is assigned a random cohort month in the year, and places at most one order per
    month from then on.
    """
    delivery_date = f"date_add(DATE(order_date), {DELIVERY_DAYS})"
    column_exprs = {
        **{
            name: _random_amount_sql(name, *bounds)
            for name, bounds in AMOUNT_RANGES.items()
        },
        **{
            name: f"IF({_uniform_sql(name)} < {probability}, '{primary}', '{alternative}')"
            for name, (probability, primary, alternative) in CHOICES.items()
        },
        "order_number": "new_order_number",
        "currency": "'USD'",
        "delivery_address_external_id": _uuid_sql("address"),
        "expected_delivery_date": delivery_date,
        "actual_delivery_date": delivery_date,
        "effective_from": timestamp_literal(created_at),
        "effective_to": "CAST(NULL AS TIMESTAMP_NTZ)",
        "is_current": "true",
        "created_at": timestamp_literal(created_at),
        "updated_at": timestamp_literal(created_at),
        "created_by": f"'generator_{year}'",
        "updated_by": f"'generator_{year}'",
    }
    total_sql = (
        f"CAST(subtotal + tax_amount + shipping_cost - discount_amount AS {MONEY})"
    )
    return (
        number_orders(_generate_purchases(customers, year, seed))
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in column_exprs.items()))
        .selectExpr("*", f"{total_sql} AS total_amount")
        .selectExpr(*ORDERS.columns)
    )
