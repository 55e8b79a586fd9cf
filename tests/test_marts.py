from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from strongroom.catalog import register_views
from strongroom.marts.deliveries import DELIVERY_MART
from strongroom.marts.purchases import PURCHASE_MART
from strongroom.marts.refresh import Mart, refresh_mart, refresh_date_range
from strongroom.marts.totals import PurchaseTotals, revisions_to_changes
from strongroom.model.vault import HUB_USER
from strongroom.plans import marts
from strongroom.plans.nightly import (
    VaultIntegrityError,
    warehouse_full_history_run,
    warehouse_nightly_run,
)
from strongroom.sources.change_log import read_change_log
from strongroom.vault.store import UnloadedVaultError, Vault
from tests.builders import (
    encode_amount,
    change,
    december_day,
    land_messages,
    make_change_log,
    find_colliding_skus,
)
from tests.compare import assert_matches_definition, assert_rows_equal

item = partial(
    change,
    "order_items",
    order_external_id="o1",
    quantity=2,
    total_price=encode_amount(500),
)
order_change = partial(change, "orders", order_external_id="o1")


def test_key_collision_returns_rows_without_publishing_mart(spark, tmp_path, caplog):
    first_sku, second_sku = find_colliding_skus()
    out_dir = f"{tmp_path}/warehouse"
    for sku in (first_sku, second_sku):
        data_dir = land_messages(
            tmp_path / "data", [item(december_day(1), product_sku=sku)]
        )
        result_df = marts.purchase_analytics_refresh(spark, data_dir, out_dir)
    assert_rows_equal(result_df.select("product_sku"), [(first_sku,), (second_sku,)])
    assert_rows_equal(
        PURCHASE_MART.table(spark, out_dir).read().select("product_sku"), [(first_sku,)]
    )
    assert "purchase_analytics is not published" in caplog.text


def test_refresh_respects_skip_load_and_since_options(spark, tmp_path):
    sales = [
        {**item(december_day(1), product_sku=f"day {n}"), "broker_ts": december_day(n)}
        for n in (1, 2, 3)
    ]
    data_dir = land_messages(tmp_path / "data", sales[:1])
    run = partial(
        marts.purchase_analytics_refresh, spark, data_dir, f"{tmp_path}/warehouse"
    )
    run()
    land_messages(tmp_path / "data", sales[1:])
    assert_rows_equal(run(skip_load=True).select("product_sku"), [("day 1",)])
    assert_rows_equal(
        run(since=december_day(3)).select("product_sku"), [("day 1",), ("day 3",)]
    )


@pytest.mark.parametrize(
    "job, option",
    [
        (marts.purchase_analytics_refresh, {"skip_load": True}),
        (marts.purchase_analytics_refresh, {"since": december_day(2)}),
        (marts.warehouse_delivery_refresh, {"skip_load": True}),
        (marts.warehouse_delivery_vault_daily, {}),
        (warehouse_nightly_run, {"since": december_day(2)}),
    ],
)
def test_unloaded_vault_raises_without_overwriting_marts(
    spark, messy, tmp_path, job, option
):
    tables = [
        mart.table(spark, str(tmp_path)) for mart in (PURCHASE_MART, DELIVERY_MART)
    ]
    for table in tables:
        table.replace(
            spark.sql(f"SELECT DATE '2024-12-01' AS {table.date_column}, 1 AS id")
        )
    with pytest.raises(UnloadedVaultError):
        job(spark, messy, str(tmp_path), **option)
    assert [table.release_number() for table in tables] == [1, 1]


def test_date_range_with_duplicate_keys_is_returned_but_not_published(spark, tmp_path):
    mart = Mart("sales", "day", ("id",))
    ddl = "day date, id int"
    day1 = december_day(1).date()
    day2 = december_day(2).date()
    existing_df = refresh_mart(
        mart, spark.createDataFrame([(day1, 1), (day2, 1)], ddl), str(tmp_path)
    )
    duplicates_df = spark.createDataFrame([(day2, 2)] * 2, ddl)
    result_df = refresh_date_range(
        mart, existing_df, duplicates_df, str(tmp_path), day2, day2
    )
    assert_rows_equal(result_df, [(day1, 1, False), (day2, 2, True), (day2, 2, True)])
    assert_rows_equal(mart.table(spark, str(tmp_path)).read(), existing_df)


def test_full_history_run_can_be_rerun(spark, messy, tmp_path):
    warehouse_full_history_run(spark, messy, str(tmp_path))
    rerun_df = warehouse_full_history_run(
        spark, messy, str(tmp_path), export_time=december_day(1)
    )
    assert_matches_definition(rerun_df, "warehouse_full_history_run", messy)


def test_delivery_metrics_are_weighted_by_items_and_customers(spark, tmp_path):
    shipment_change = partial(
        change, "shipments", december_day(1), created_date="2024-12-01"
    )
    messages = [
        *(order_change(december_day(n), user_external_id=f"u{n}") for n in (1, 2)),
        *(item(december_day(1), product_sku=sku) for sku in "abc"),
        shipment_change(
            shipment_external_id="s1",
            order_external_id="o1",
            dispatched_date="2024-12-08",
        ),
        shipment_change(shipment_external_id="s2", dispatched_date="2024-12-01"),
    ]
    (row,) = marts.warehouse_delivery_refresh(
        spark, land_messages(tmp_path, messages)
    ).collect()
    assert (row.warehouse_code, row.warehouse_name) == (None, "Unknown Warehouse")
    assert (row.order_count, row.unique_customers_count, row.total_shipment_qty) == (
        1,
        2,
        12,
    )
    # Processing time is seven days for six joined rows and zero for one, averaging six days.
    assert row.avg_processing_time_min == 6 * 24 * 60


def test_daily_refresh_rewrites_only_target_date_partition(spark, messy, tmp_path):
    run = partial(marts.warehouse_delivery_daily_refresh, spark, messy, str(tmp_path))
    before_df = run()
    after_df = run(business_date=date(2025, 1, 7), look_back_days=0)
    assert_rows_equal(after_df.drop("refreshed"), before_df.drop("refreshed"))
    changed_files = set(after_df.inputFiles()) ^ set(before_df.inputFiles())
    assert changed_files and all(
        "shipment_date=2025-01-07" in path for path in changed_files
    )


def test_order_date_correction_moves_totals_to_new_date(spark, tmp_path):
    totals = PurchaseTotals(spark, f"{tmp_path}/warehouse")
    messages = [
        order_change(december_day(1), order_date="2024-11-01"),
        item(december_day(1), product_sku="a"),
    ]
    totals.build(make_change_log(spark, tmp_path, messages))
    correction_df = make_change_log(
        spark, tmp_path, [order_change(december_day(2), order_date="2024-11-02")]
    )
    assert_rows_equal(
        revisions_to_changes(totals.revisions(correction_df)),
        [
            (date(2024, 11, 1), "a", "delete", 2, Decimal(5), None, None),
            (date(2024, 11, 2), "a", "insert", None, None, 2, Decimal(5)),
        ],
    )


def test_totals_handle_overlapping_batches_failed_runs_and_retries(
    spark, messy, tmp_path
):
    log_df = read_change_log(spark, messy)
    totals = PurchaseTotals(spark, str(tmp_path))
    totals.build(log_df.filter("log_offset % 3 = 0"))
    unapplied_df = totals.revisions(log_df.filter("log_offset % 3 = 1"))
    assert not unapplied_df.isEmpty()
    revisions_df = totals.revisions(log_df.filter("log_offset % 3 != 1"))
    for _ in range(2):
        totals.apply(revisions_df)
    assert_matches_definition(totals.table.read(), "stream_purchase_totals", messy)
    assert totals.revisions(log_df).isEmpty()


def test_nightly_run_is_idempotent_and_queryable_but_fails_on_corrupt_vault(
    spark, messy, tmp_path
):
    vault = Vault(spark, str(tmp_path))
    warehouse_nightly_run(spark, messy, vault.path)
    counts_df = warehouse_nightly_run(spark, messy, vault.path)
    assert_matches_definition(counts_df, "warehouse_nightly_run", messy)

    assert {row.table_name for row in counts_df.collect()} < set(register_views(vault))
    vault_query = """
        SELECT product_sku, sum(nvl(quantity, 0))
        FROM link_order_item JOIN hub_product USING (hub_product_key)
        JOIN sat_order_item_details USING (link_order_item_key)
        WHERE load_end_date IS NULL GROUP BY ALL"""
    mart_query = (
        "SELECT product_sku, sum(purchase_qty) FROM purchase_analytics GROUP BY ALL"
    )
    assert_rows_equal(spark.sql(vault_query), spark.sql(mart_query))

    vault.table(HUB_USER).segments.add(vault.read(HUB_USER).limit(1))
    with pytest.raises(VaultIntegrityError, match="hub_user"):
        warehouse_nightly_run(spark, messy, vault.path)
    assert DELIVERY_MART.table(spark, vault.path).release_number() == 2
