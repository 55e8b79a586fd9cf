"""Logistic regression models that predict late deliveries and repeat purchases.

All features have low cardinality, so one pass aggregates the training data into weighted rows.
The optimizer iterates over those rows only, and scoring is a plain SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.analytics.cohorts import CUSTOMER_KEY
from strongroom.functions.measures import DELIVERED_LATE
from strongroom.functions.sql import timestamp_literal
from strongroom.operators.skew import join_dimension
from strongroom.storage.scratch import materialize

# Prior strength as a pseudo-count: regularizes small datasets and has little effect on large ones.
_PRIOR_ROWS = 10

_CREATION_TIME_COLUMNS = (
    "shipment_external_id",
    "order_external_id",
    "origin_warehouse_code",
    "destination_type",
    "created_date",
    "estimated_delivery_date",
    "weight_grams",
    "package_count",
)
_PROMISED_HALF_DAYS = "(estimated_delivery_date - created_date) div INTERVAL '12' HOUR"
_SHIPMENT_FEATURES = {
    "to_address": "INT(destination_type = 'address')",
    "on_weekend": "INT(weekday(DATE(created_date)) >= 5)",
    "quarter_of_day": "hour(created_date) div 6",
    "promised_half_days": f"least(greatest({_PROMISED_HALF_DAYS}, 0), 28)",
    "heaviness": "least(greatest(floor(nvl(log2(weight_grams), 0)) - 11, 0), 2)",
    "several_packages": "INT(package_count > 1)",
    "express": "INT(delivery_type <=> 'express')",
}
_CUSTOMER_FEATURES = ("recency", "tenure", "frequency", "recent_frequency")


def _aggregate_training_rows(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    return materialize(df.groupBy(*columns, F.expr(f"INT({label}) AS label")).count())


def _count_labels(weighted_df: DataFrame) -> tuple[int, int]:
    """Return the total and positive-label counts of training rows."""
    return tuple(
        weighted_df.selectExpr(
            "nvl(sum(count), 0)", "nvl(sum(count * label), 0)"
        ).first()
    )


def _fit_probability_expr(
    weighted_df: DataFrame, features: Sequence[str], rule_of_thumb: str | None = None
) -> str:
    """Fit a logistic regression on weighted rows and return SQL for the positive-class probability.

    Fitting requires both classes. If either is missing, fall back to the ``rule_of_thumb``
    expression when given, or to the Laplace-smoothed positive rate otherwise.
    """
    total_count, positive_count = _count_labels(weighted_df)
    if positive_count in (0, total_count):
        return rule_of_thumb or f"{positive_count + 1} / {total_count + 2}"
    estimator = LogisticRegression(
        weightCol="count", regParam=_PRIOR_ROWS / total_count
    )
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(weighted_df)
    )
    terms = (
        f"{weight:.6f}D * {name}" for weight, name in zip(model.coefficients, features)
    )
    return f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))"


def _target_encode_warehouses(weighted_df: DataFrame) -> DataFrame:
    """Encode each warehouse as its late-delivery log odds ratio vs. overall, shrunk towards 0."""
    total_count, late_count = _count_labels(weighted_df)
    late_rate = (late_count + 1) / (total_count + 2)
    odds_ratio = f"""(sum(count * label) / {late_rate}D + {_PRIOR_ROWS})
        / (sum(count * (1 - label)) / {1 - late_rate}D + {_PRIOR_ROWS})"""
    return weighted_df.groupBy("warehouse").agg(
        F.expr(f"ln({odds_ratio}) AS track_record")
    )


def predict_late_delivery(
    shipments: DataFrame, orders: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the probability of late delivery for shipments created at or after the cutoff.

    The model is trained on shipments delivered before the cutoff, using only features available at
    shipment creation. ``is_late`` is the actual outcome, if known.
    """
    delivery_types = orders.select("order_external_id", "delivery_type")

    def build_features(condition: str) -> DataFrame:
        eligible = shipments.filter(
            f"estimated_delivery_date IS NOT NULL AND {condition}"
        )
        labelled = eligible.select(
            *_CREATION_TIME_COLUMNS, F.expr(f"{DELIVERED_LATE} AS is_late")
        )
        return join_dimension(labelled, delivery_types, "order_external_id").selectExpr(
            "shipment_external_id",
            "is_late",
            "origin_warehouse_code AS warehouse",
            *(f"{expr} AS {name}" for name, expr in _SHIPMENT_FEATURES.items()),
        )

    cutoff_literal = timestamp_literal(cutoff)
    training_df = build_features(
        f"created_date < {cutoff_literal} AND actual_delivery_date < {cutoff_literal}"
    )
    weighted_df = _aggregate_training_rows(
        training_df, ["warehouse", *_SHIPMENT_FEATURES], "is_late"
    )
    encodings = _target_encode_warehouses(weighted_df)
    probability = _fit_probability_expr(
        weighted_df.join(encodings, "warehouse"), ["track_record", *_SHIPMENT_FEATURES]
    )
    return (
        join_dimension(
            build_features(f"created_date >= {cutoff_literal}"), encodings, "warehouse"
        )
        .fillna({"track_record": 0})
        .selectExpr(
            "shipment_external_id", f"{probability} AS late_probability", "is_late"
        )
    )


def _log_bucket(quantity: str) -> str:
    return f"round(2 * log2({quantity} + 1))"


def _build_customer_features(
    orders: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build order history features and a repeat-purchase label per customer as of the cutoff."""
    weeks_ago = f"datediff(DATE({timestamp_literal(cutoff)}), DATE(order_date)) / 7"
    return (
        orders.filter(f"order_date < {timestamp_literal(cutoff + horizon)}")
        .selectExpr(
            CUSTOMER_KEY,
            f"IF(order_date < {timestamp_literal(cutoff)}, {weeks_ago}, NULL) AS weeks_ago",
            f"order_date >= {timestamp_literal(cutoff - horizon)} AND weeks_ago IS NOT NULL AS is_recent",
        )
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.expr("floor(min(weeks_ago)) AS recency"),
            F.expr(f"{_log_bucket('max(weeks_ago)')} AS tenure"),
            F.expr(f"{_log_bucket('count(weeks_ago)')} AS frequency"),
            F.expr(f"{_log_bucket('count_if(is_recent)')} AS recent_frequency"),
            F.expr("bool_or(weeks_ago IS NULL) AS ordered_again"),
        )
        .filter("recency IS NOT NULL")
    )


def predict_repeat_purchase(
    orders: DataFrame, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Predict each existing customer's probability of ordering within the horizon after the cutoff.

    The model is trained on a snapshot from one horizon earlier, whose labels are fully observed by
    the cutoff. This prevents data leakage from later orders.
    """
    horizon = timedelta(days=horizon_days)
    weighted_df = _aggregate_training_rows(
        _build_customer_features(orders, cutoff - horizon, horizon),
        _CUSTOMER_FEATURES,
        "ordered_again",
    )
    probability = _fit_probability_expr(
        weighted_df, _CUSTOMER_FEATURES, rule_of_thumb="1 / (2 + recency)"
    )
    return _build_customer_features(orders, cutoff, horizon).selectExpr(
        CUSTOMER_KEY, f"{probability} AS repeat_probability", "ordered_again"
    )
