"""Tests against small synthetic shop datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from strongroom.plans import change_capture, customers, history, quality
from tests.builders import (
    encode_amount,
    change,
    december_day,
    land_messages,
    write_shop_exports,
)
from tests.compare import assert_rows_equal

user_change = partial(change, "users", user_external_id="u1", status="active")
order_change = partial(change, "orders", order_external_id="o1", status="paid")
shipment_change = partial(change, "shipments", shipment_external_id="s1")


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def month(month_number: int) -> datetime:
    return datetime(2024, month_number, 15)


def test_required_column_and_range_checks(spark, tmp_path):
    item_change = partial(
        change, "order_items", december_day(1), order_external_id="o1", product_sku="a"
    )
    invalid_change = item_change(
        quantity=0, unit_price=encode_amount(-150), total_price=encode_amount(0)
    )
    other_changes = [
        item_change(quantity=""),
        item_change(),
        item_change(op="d", quantity=-1),
    ]
    shop = land_messages(tmp_path, [invalid_change, invalid_change, *other_changes])
    required_columns_df = quality.dq_required_columns(spark, shop).drop("source_table")
    assert_rows_equal(
        required_columns_df.filter("column_name IN ('product_sku', 'quantity')"),
        [("product_sku", 3, 0, 0, True), ("quantity", 3, 1, 1, False)],
    )
    range_violations_df = quality.dq_range_checks(spark, shop).selectExpr(
        "column_name", "STRING(bad_value)"
    )
    assert_rows_equal(
        range_violations_df, [("quantity", "0.00"), ("unit_price", "-1.50")]
    )


def test_flags_invalid_shipment_destinations(spark, tmp_path):
    versions = rows(
        "destination_type destination_pickup_point_code destination_address_external_id",
        *[("address", None, None), ("address", "", "a1"), ("locker", None, None)],
        *[("address", None, "a1"), ("pickup_point", None, "a1")],
    )
    shop = land_messages(
        tmp_path,
        [
            shipment_change(december_day(day), **row)
            for day, row in enumerate(versions, 1)
        ],
    )
    assert_rows_equal(
        quality.dq_shipment_destination(spark, shop).select(
            "load_date", "problem", "is_latest"
        ),
        [
            (december_day(1), "neither", False),
            (december_day(2), "both", False),
            (december_day(5), "wrong_kind", True),
        ],
    )


def test_duplicate_key_orphan_column_width_and_order_total_checks(spark, tmp_path):
    shop = write_shop_exports(
        tmp_path,
        shop_users=[{"user_external_id": "U1"}],
        products=rows("product_sku currency", ("a", "€€€"), ("b", "EURO")),
        shop_orders=rows(
            "order_external_id user_external_id subtotal tax_amount shipping_cost discount_amount"
            " total_amount",
            ("o1", "U1", 20, 2, 5, 1, 26),
            ("o2", "u1", 10, 0, 0, 0, 11),
            ("o3", None, 0, 0, 0, 0, 0),
        ),
        order_items=rows(
            "order_item_id order_external_id product_sku quantity unit_price total_price",
            *[(1, "o1", "a", 2, 5, 10), (2, "o1", "a", 2, 5, 10)],
            *[(4, "o2", "c", 1, 3, 3), (3, "o2", "c", 1, 3, 4)],
        ),
    )
    assert_rows_equal(
        quality.dq_duplicate_keys(spark, shop).drop("table_name", "event_time"),
        [(1, "o1", "a", 2, False), (3, "o2", "c", 2, True)],
    )
    assert_rows_equal(
        quality.dq_orphans(spark, shop),
        [
            ("shop_orders", "user_external_id", "u1", 1, True),
            ("order_items", "product_sku", "c", 2, False),
        ],
    )
    width_violations_df = quality.dq_column_widths(spark, shop).filter("too_long > 0")
    assert_rows_equal(width_violations_df, [("products", "currency", 3, 1, 4)])
    assert_rows_equal(
        quality.dq_order_totals(spark, shop), [("o2", 1, 3, 2, 1), ("o3", 0, 0, 0, 0)]
    )


def test_flags_inconsistent_status_history(spark, tmp_path):
    shop = write_shop_exports(
        tmp_path,
        shop_orders=rows(
            "order_external_id status", ("o1", "completed"), ("o2", "paid")
        ),
        order_status_history=rows(
            "history_id order_external_id changed_at old_status new_status",
            *[
                (1, "o1", december_day(1), None, "created"),
                (2, "o1", december_day(1), None, "created"),
            ],
            *[
                (3, "o1", december_day(2), "paid", "shipped"),
                (4, "o2", december_day(1), "created", "paid"),
            ],
        ),
    )
    assert_rows_equal(
        quality.dq_status_chains(spark, shop),
        [
            (3, "broken_chain", "o1", "created", "paid"),
            (3, "stale_end", "o1", "completed", "shipped"),
            (4, "bad_start", "o2", None, "created"),
        ],
    )


def test_legacy_loader_with_late_and_duplicate_changes(spark, tmp_path):
    duplicate_inserts = [
        {**user_change(december_day(1), op="c"), "broker_ts": december_day(day)}
        for day in (2, 3)
    ]
    newer_change = order_change(december_day(9))
    late_change = order_change(december_day(7))
    shop = land_messages(
        tmp_path, [*duplicate_inserts, newer_change, late_change, late_change]
    )
    assert_rows_equal(
        history.history_legacy_replay(spark, shop).drop("source_table"),
        [
            *[("u1", december_day(2), None, "c"), ("u1", december_day(3), None, "c")],
            *[
                ("o1", december_day(9), december_day(7), "u"),
                ("o1", december_day(7), december_day(7), "u"),
            ],
        ],
    )
    faults_df = history.history_legacy_faults(spark, shop)
    assert_rows_equal(faults_df, [("users", 1, 0, 1, 0), ("orders", 1, 1, 0, 1)])
    late_changes_df = change_capture.cdc_late_changes(spark, shop)
    lateness_df = late_changes_df.select("log_offset", "newest_seen", "behind_ms")
    assert_rows_equal(
        lateness_df, [(late_change["log_offset"], december_day(9), 2 * 86_400_000)]
    )


def test_point_in_time_rows(spark, tmp_path):
    versions = [
        order_change(december_day(day), subtotal=encode_amount(amount))
        for day, amount in ((3, 1), (9, 1), (10, 2))
    ]
    pit_df = history.vault_pit_orders(spark, land_messages(tmp_path, versions)).drop(
        "hub_order_key"
    )
    assert_rows_equal(
        pit_df.filter("snapshot_date < '2024-12-20'"),
        [
            (date(2024, 12, 9), december_day(9), december_day(3)),
            (date(2024, 12, 16), december_day(10), december_day(10)),
        ],
    )


def test_backdated_update_restates_status(spark, tmp_path):
    changes = [
        user_change(december_day(1), effective_from="2024-12-01"),
        user_change(december_day(25), status="suspended", effective_from="2024-12-15"),
        user_change(december_day(26), status="closed", effective_from="2024-12-26"),
        user_change(
            december_day(2),
            user_external_id="u2",
            effective_from="2024-12-02",
            effective_to="2024-12-20",
        ),
    ]
    status_df = history.users_bitemporal_status(spark, land_messages(tmp_path, changes))
    assert_rows_equal(status_df, [("u1", "active", "suspended", True)])


def test_reconciles_vault_orders_with_source(spark, tmp_path):
    exported_orders = rows(
        "order_external_id status payment_status updated_at",
        *[
            ("o1", "shipped", "paid", december_day(5)),
            ("same", "paid", None, december_day(5)),
        ],
        *[("unseen", "paid", None, december_day(1)), ("old", "paid", None, month(11))],
    )
    changes = [
        order_change(december_day(2), order_external_id=order_id)
        for order_id in ("o1", "same", "gone", "lost")
    ]
    land_messages(
        tmp_path,
        [*changes, order_change(december_day(3), op="d", order_external_id="gone")],
    )
    assert_rows_equal(
        history.vault_reconcile_orders(
            spark, write_shop_exports(tmp_path, shop_orders=exported_orders)
        ),
        [
            ("o1", "different", "status,payment_status", december_day(2)),
            ("unseen", "missing_in_vault", None, None),
            ("gone", "deleted_in_source", None, december_day(2)),
            ("lost", "missing_in_source", None, december_day(2)),
        ],
    )


def test_cohort_revenue_and_retention_by_first_delivery(spark, tmp_path):
    shop = write_shop_exports(
        tmp_path,
        shop_orders=rows(
            "order_external_id user_external_id order_date total_amount status",
            *[("o1", "a", month(1), 10, "paid"), ("o2", "a", month(3), 6, "paid")],
            *[
                ("o3", "b", month(1), 20, "paid"),
                ("o4", "b", month(3), -2, "cancelled"),
            ],
            *[
                ("o5", "old", datetime(2023, 5, 1), 1, "paid"),
                ("o6", "old", month(1), 99, "paid"),
            ],
        ),
        shipments=rows(
            "order_external_id estimated_delivery_date actual_delivery_date",
            *[
                ("o1", december_day(2), december_day(2)),
                ("o2", december_day(1), december_day(9)),
                ("o3", december_day(1), december_day(2)),
            ],
        ),
    )
    revenue_df = customers.cohort_true_revenue(spark, shop).drop("cohort_month")
    assert_rows_equal(revenue_df, [(0, 2, 2, 30, 30, 15), (2, 2, 2, 4, 34, 17)])
    assert_rows_equal(
        customers.cohort_retention_by_first_delivery(spark, shop).drop("cohort_month"),
        [("on_time", 0, 1, 1, 100), ("on_time", 2, 1, 1, 100), ("late", 0, 1, 1, 100)],
    )


def test_decay_fit_when_retention_halves_monthly(spark, tmp_path):
    # May is the latest month, so it may be incomplete and is excluded from the fit.
    active_users_by_month = {1: 8, 2: 4, 3: 2, 4: 1, 5: 7}
    orders = [
        (f"u{i}", month(month_number))
        for month_number, user_count in active_users_by_month.items()
        for i in range(user_count)
    ]
    shop = write_shop_exports(
        tmp_path, shop_orders=rows("user_external_id order_date", *orders)
    )
    fit_df = customers.cohort_retention_decay_fit(spark, shop)
    assert_rows_equal(fit_df, [(date(2024, 1, 1), 8, 3, 1.0, 0.5, 0.5**12)])
