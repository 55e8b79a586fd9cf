from __future__ import annotations

from datetime import datetime
from math import exp

import pytest
from pyspark.sql.functions import count_distinct

from strongroom.analytics import cohorts
from strongroom.model.sources import ORDERS, USERS
from strongroom.plans.customers import generate_cohort_orders
from strongroom.sources import generator
from strongroom.sources.exports import read_export
from strongroom.storage.scratch import materialize
from tests.compare import assert_rows_equal

CUSTOMERS = 24_000


@pytest.fixture(scope="module")
def orders(spark):
    customers_df = generator.generate_customers(spark, CUSTOMERS)
    return materialize(
        generator.cohort_orders(customers_df, 2024, datetime(2025, 1, 1))
    )


def test_cohort_retention_matches_configured_decay(orders):
    report = cohorts.build_cohort_report(orders, 2024).collect()
    assert sum(row.cohort_size for row in report) == CUSTOMERS
    for row in report:
        assert row.cohort_size == pytest.approx(CUSTOMERS / 12, rel=0.1)
        for period in range(13 - row.cohort_month.month):
            retention_rate = exp(-period / generator.DECAY_MONTHS)
            assert float(row[f"period_{period}_pct"]) == pytest.approx(
                100 * retention_rate, abs=4
            )


def test_orders_satisfy_schema_and_constraints(orders):
    assert orders.dtypes == [(field.name, field.type) for field in ORDERS.fields]
    constraints = [
        *(f"{field.name} IS NOT NULL" for field in ORDERS.required),
        *(
            f"{name} BETWEEN {low} AND {high}"
            for name, (low, high) in generator.AMOUNT_RANGES.items()
        ),
        "total_amount = subtotal + tax_amount + shipping_cost - discount_amount",
        "year(order_date) = 2024",
    ]
    assert orders.filter(f"NOT ({' AND '.join(constraints)})").isEmpty()
    assert set(orders.select(*map(count_distinct, ORDERS.unique)).first()) == {
        orders.count()
    }


def test_categorical_values_match_configured_probabilities(orders):
    for name, (probability, common_value, _) in generator.CHOICES.items():
        (frequency,) = orders.selectExpr(f"avg(INT({name} = '{common_value}'))").first()
        assert frequency == pytest.approx(probability, abs=0.01)


def test_orders_are_deterministic_for_a_given_seed(spark, strained, messy):
    orders_df = generate_cohort_orders(spark, messy)
    assert_rows_equal(orders_df, generate_cohort_orders(strained, messy))
    assert orders_df.intersect(generate_cohort_orders(spark, messy, seed=1)).isEmpty()
    user_keys_df = read_export(spark, messy, USERS).select(*USERS.key)
    assert_rows_equal(orders_df.select(*USERS.key).distinct(), user_keys_df)
