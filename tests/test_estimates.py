"""Check that approximate aggregations stay within their error bounds."""

from __future__ import annotations

from math import ceil, floor

import pytest

from strongroom.analytics import sketches
from strongroom.plans import logistics, quality
from tests.compare import connect_duckdb

WATCHED_COLUMNS = {
    "change_events.message_key",
    "order_items.product_sku",
    "shop_orders.user_external_id",
    "shipments.origin_warehouse_code",
}


@pytest.fixture(params=["large_shop", "messy"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_unique_customer_estimates_are_within_five_percent(spark, data_dir):
    exact_query = """
        SELECT origin_warehouse_code AS code, date_trunc('month', created_date)::DATE AS month,
            count(*), count(DISTINCT user_external_id)
        FROM shipments JOIN shop_orders USING (order_external_id) GROUP BY CUBE (code, month)"""
    expected = {
        row[:2]: row[2:] for row in connect_duckdb(data_dir).sql(exact_query).fetchall()
    }
    rows = logistics.approx_unique_customers_rollup(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for grain, code, month, shipment_count, estimate in rows:
        dimensions = [
            name for name, v in (("warehouse", code), ("month", month)) if v is not None
        ]
        assert grain == ("_".join(dimensions) or "total")
        assert shipment_count == expected[code, month][0]
        assert estimate == pytest.approx(expected[code, month][1], rel=0.05)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_query = """
        SELECT origin_warehouse_code,
            list_sort(list((epoch_us(dispatched_date) - epoch_us(created_date)) / 60000000))
        FROM shipments WHERE dispatched_date IS NOT NULL GROUP BY ALL"""
    expected = dict(connect_duckdb(data_dir).sql(exact_query).fetchall())
    rows = logistics.approx_processing_percentiles(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for code, count, *estimates in rows:
        durations = expected[code]
        assert count == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = durations[max(floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = durations[min(ceil((quantile + 0.005) * count), count - 1)]
            assert lower_bound <= estimate <= upper_bound


def test_reports_all_hot_keys_and_excludes_infrequent_keys(spark, data_dir):
    rows = quality.approx_hot_keys(spark, data_dir).collect()
    assert {row.key_column for row in rows} <= WATCHED_COLUMNS
    for column in WATCHED_COLUMNS:
        table = column.split(".")[0]
        exact_query = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
        counts = dict(connect_duckdb(data_dir).sql(exact_query).fetchall())
        total = sum(counts.values())
        reported = {row.key_value: row for row in rows if row.key_column == column}
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, row in reported.items():
            assert row.total_rows == total
            assert counts[value] >= 0.005 * total
            assert abs(row.approx_rows - counts[value]) <= 0.005 * total


def test_finds_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' ELSE STRING(id) END"
    )
    (row,) = sketches.find_heavy_hitters({"keys": keys_df}, 0.01).collect()
    assert row.key_value == "hot"
    assert row.approx_rows == pytest.approx(5_000, abs=200)
