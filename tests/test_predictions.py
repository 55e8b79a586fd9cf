"""Test that the models beat simple baselines on held-out data and have no data leakage."""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import expr

from strongroom.analytics.predictions import (
    predict_late_delivery,
    predict_repeat_purchase,
)
from strongroom.model.sources import ORDERS, SHIPMENTS
from strongroom.plans.calendar import MODEL_CUTOFF
from strongroom.plans.customers import repeat_purchase_model
from strongroom.plans.logistics import late_delivery_model
from strongroom.sources.exports import read_export
from tests.compare import assert_rows_equal, connect_duckdb


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    u_statistic = (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * num_negatives)


def test_late_delivery_model_beats_warehouse_baseline(spark, large_shop):
    baseline_sql = f"""
        SELECT shipment_external_id,
            avg((actual_delivery_date > estimated_delivery_date)::INT)
                FILTER (greatest(created_date, actual_delivery_date) < '{MODEL_CUTOFF}')
                OVER (PARTITION BY origin_warehouse_code)
        FROM shipments
        QUALIFY created_date >= '{MODEL_CUTOFF}' AND estimated_delivery_date IS NOT NULL"""
    late_rates = dict(connect_duckdb(large_shop).sql(baseline_sql).fetchall())
    predictions = late_delivery_model(spark, large_shop).toPandas()
    assert sorted(predictions.shipment_external_id) == sorted(late_rates)
    assert predictions.late_probability.between(0, 1).all()

    labelled = predictions.dropna()
    baseline = labelled.shipment_external_id.map(late_rates)
    baseline_auc = area_under_roc(baseline.fillna(baseline.mean()), labelled.is_late)
    assert (
        area_under_roc(labelled.late_probability, labelled.is_late)
        > baseline_auc + 0.03
    )


def test_repeat_purchase_model_beats_recency_baseline(spark, large_shop):
    baseline_sql = f"""
        SELECT user_external_id, epoch(max(order_date) FILTER (order_date < '{MODEL_CUTOFF}')) last,
            bool_or(order_date::DATE - DATE '{MODEL_CUTOFF.date()}' BETWEEN 0 AND 89)
        FROM shop_orders GROUP BY ALL HAVING last IS NOT NULL"""
    reference_rows = connect_duckdb(large_shop).sql(baseline_sql).fetchall()
    predictions = repeat_purchase_model(spark, large_shop).toPandas()
    assert_rows_equal(
        zip(predictions.user_external_id, predictions.ordered_again),
        [(r[0], r[2]) for r in reference_rows],
    )
    assert predictions.repeat_probability.between(0, 1).all()

    baseline = predictions.user_external_id.map(
        {user: last_order_ts for user, last_order_ts, _ in reference_rows}
    )
    baseline_auc = area_under_roc(baseline, predictions.ordered_again)
    assert (
        area_under_roc(predictions.repeat_probability, predictions.ordered_again)
        > baseline_auc
    )


def test_orders_after_cutoff_do_not_leak_into_predictions(spark, shop):
    orders = read_export(spark, shop, ORDERS)
    past_orders = orders.where(f"order_date < '{MODEL_CUTOFF}'")
    predictions = (
        predict_repeat_purchase(input_df, MODEL_CUTOFF, 90)
        for input_df in (orders, past_orders)
    )
    assert_rows_equal(*(df.drop("ordered_again") for df in predictions))


def test_shipment_outcomes_do_not_leak_into_predictions(spark, shop):
    shipments, orders = (
        read_export(spark, shop, table) for table in (SHIPMENTS, ORDERS)
    )
    masked_date = expr(
        f"IF(created_date < '{MODEL_CUTOFF}', actual_delivery_date, NULL)"
    )
    masked = shipments.withColumn("actual_delivery_date", masked_date).drop(
        "status", "dispatched_date"
    )
    predictions = (
        predict_late_delivery(input_df, orders, MODEL_CUTOFF)
        for input_df in (shipments, masked)
    )
    assert_rows_equal(*(df.drop("is_late") for df in predictions))


def test_late_probability_defaults_to_half_without_training_data(spark, messy):
    shipments = read_export(spark, messy, SHIPMENTS).where(
        f"created_date >= '{MODEL_CUTOFF}'"
    )
    predictions = predict_late_delivery(
        shipments, read_export(spark, messy, ORDERS), MODEL_CUTOFF
    )
    assert_rows_equal(predictions.select("late_probability").distinct(), [(0.5,)])
