from __future__ import annotations

import re
from decimal import Decimal
from functools import partial

import pytest

from strongroom.model import vault as model
from strongroom.plans import change_capture, history, vault_loads
from strongroom.session import run_concurrently
from strongroom.sources.change_log import read_change_log
from strongroom.storage.scratch import staged
from strongroom.vault.audit import check_integrity
from strongroom.vault.batch import decoded_batch
from strongroom.vault.load import VaultLoader, register_source_systems
from strongroom.vault.rows import build_satellite_rows
from strongroom.vault.store import Vault
from tests.builders import (
    encode_amount,
    change,
    december_day,
    make_log_record,
    make_change_log,
)
from tests.compare import assert_matches_definition, assert_rows_equal

LARGEST_COMPILED_METHOD_BYTES = 8000

user_change = partial(change, "users", user_external_id="u1")
product_change = partial(change, "products", product_sku="p1")


@pytest.fixture
def vault(spark, tmp_path):
    return Vault(spark, f"{tmp_path}/vault")


@pytest.fixture
def load(vault, tmp_path):
    def load_messages(targets, *messages, **options):
        VaultLoader(vault, targets, **options).load_changes(
            make_change_log(vault.spark, tmp_path, messages)
        )

    return load_messages


def test_late_version_is_inserted_in_order_and_delete_does_not_end_date(vault, load):
    users = model.SAT_USER_DETAILS
    load(
        [users],
        user_change(december_day(1), status="a"),
        user_change(december_day(9), status="c"),
        user_change(december_day(12), "d"),
    )
    load([users], user_change(december_day(5), status="b"))
    columns = ("load_date", "load_end_date", "status")
    expected = [
        (december_day(1), december_day(5), "a"),
        (december_day(5), december_day(9), "b"),
        (december_day(9), None, "c"),
    ]
    assert_rows_equal(vault.read(users).select(*columns), expected)
    assert_rows_equal(
        vault.as_of(users, december_day(5)).select(*columns), [expected[1]]
    )
    assert_rows_equal(vault.current(users).select("status"), [("c",)])


@pytest.mark.parametrize(
    "keep_stored, winner", [(False, "first in log"), (True, "first to come")]
)
def test_resolves_conflicting_versions_with_same_load_date(
    vault, load, keep_stored, winner
):
    users = model.SAT_USER_DETAILS
    load(
        [users],
        user_change(december_day(1), lsn=2, status="first to come"),
        user_change(december_day(1), lsn=None, status="x"),
    )
    load(
        [users],
        user_change(december_day(1), lsn=1, status="first in log"),
        keep_stored=keep_stored,
    )
    assert_rows_equal(vault.read(users).select("status"), [(winner,)])


def test_unchanged_version_becomes_change_when_late_version_precedes_it(vault, load):
    prices = model.SAT_PRODUCT_PRICE
    load(
        [prices],
        product_change(december_day(1), price=encode_amount(100)),
        product_change(december_day(9), price=encode_amount(100)),
    )
    assert_rows_equal(vault.current(prices).select("load_date"), [(december_day(1),)])
    load([prices], product_change(december_day(5), price=encode_amount(80)))
    assert_rows_equal(
        vault.read(prices).select("load_date"),
        [(december_day(1),), (december_day(5),), (december_day(9),)],
    )
    assert_rows_equal(
        vault.as_of(prices, december_day(8)).select("price"), [(Decimal("0.80"),)]
    )


def test_key_only_change_creates_hub_row_but_no_satellite_row(vault, load):
    load(
        [model.HUB_USER, model.SAT_USER_DETAILS],
        user_change(december_day(1), status=None),
    )
    assert vault.read(model.HUB_USER).count() == 1
    assert vault.read(model.SAT_USER_DETAILS).isEmpty()


def test_invalid_messages_and_events_are_quarantined_once(vault, load):
    make_event = partial(
        change, "user_status_history", december_day(1), user_external_id="u1"
    )
    invalid_messages = {
        "no_changed_at": make_event(changed_at="yesterday", new_status="active"),
        "no_new_status": make_event(changed_at="2024-12-01"),
        "malformed": make_log_record("user_status_history", '{"made up": '),
    }
    messages = [
        *invalid_messages.values(),
        make_event(changed_at="2024-12-01", new_status="active"),
    ]
    for _ in range(2):
        load([model.SAT_USER_STATUS_HISTORY], *messages * 2, set_aside=True)
    expected = [
        (reason, row["message_value"]) for reason, row in invalid_messages.items()
    ]
    assert_rows_equal(vault.rejected.read().select("reason", "message_value"), expected)
    assert vault.table(model.SAT_USER_STATUS_HISTORY).read().count() == 1


def test_audit_reports_orphans_until_placeholders_are_loaded(vault, load):
    tables = [model.HUB_ORDER, model.HUB_USER, model.LINK_ORDER_USER]
    order = change(
        "orders", december_day(1), order_external_id="o1", user_external_id="unknown"
    )
    register_source_systems(vault)
    load(tables, order)
    orphans = (
        check_integrity(vault, tables)
        .filter("orphan_rows > 0")
        .select("table_name", "orphan_rows")
    )
    assert_rows_equal(orphans, [("link_order_user", 1)])
    load(tables, order, placeholders=True)
    assert check_integrity(vault, tables).filter("orphan_rows > 0").isEmpty()


def test_overlapping_batches_match_full_load_and_rerun_is_idempotent(
    spark, messy, tmp_path
):
    log = read_change_log(spark, messy)
    full_vault = Vault(spark, f"{tmp_path}/once")
    incremental_vault = Vault(spark, f"{tmp_path}/pieces")
    VaultLoader(full_vault, model.ALL_VAULT_TABLES).load_changes(log)
    first_load = {
        table: full_vault.table(table).read() for table in model.ALL_VAULT_TABLES
    }
    VaultLoader(full_vault, model.ALL_VAULT_TABLES).load_changes(log)
    for batch_filter in ("log_offset % 3 != 0", "log_offset % 3 != 1"):
        VaultLoader(incremental_vault, model.ALL_VAULT_TABLES).load_changes(
            log.filter(batch_filter)
        )

    def check_table(table):
        assert full_vault.table(table).read().count() == first_load[table].count()
        # Hub and link rows take their load_date from the first batch that contains their key.
        ignored_columns = [] if isinstance(table, model.Satellite) else ["load_date"]
        assert_rows_equal(
            incremental_vault.read(table).drop(*ignored_columns),
            full_vault.read(table).drop(*ignored_columns),
        )

    run_concurrently(
        spark, [partial(check_table, table) for table in model.ALL_VAULT_TABLES]
    )


def test_incremental_merge_is_idempotent(spark, messy, tmp_path):
    first_run = history.history_incremental_merge(spark, messy, str(tmp_path))
    second_run = history.history_incremental_merge(spark, messy, str(tmp_path))
    assert_rows_equal(
        second_run, first_run.selectExpr("* EXCEPT (merge_action)", "'kept'")
    )


def test_cdc_merge_is_idempotent(spark, messy, tmp_path):
    first_run = change_capture.cdc_merge_orders(spark, messy, str(tmp_path))
    assert_rows_equal(
        change_capture.cdc_merge_orders(spark, messy, str(tmp_path)), first_run
    )


def test_incremental_hub_load_is_idempotent(spark, messy, tmp_path):
    assert not vault_loads.vault_hub_increment(spark, messy, str(tmp_path)).isEmpty()
    assert vault_loads.vault_hub_increment(spark, messy, str(tmp_path)).isEmpty()


def test_merge_recovers_from_interrupted_initial_load(spark, messy, tmp_path):
    for uncommitted_dir in ("_temporary", "data/write=w1/_temporary"):
        (tmp_path / model.SAT_ORDER_DETAILS.name / uncommitted_dir).mkdir(parents=True)
    merged = history.history_incremental_merge(spark, messy, str(tmp_path))
    assert_matches_definition(merged, "history_incremental_merge", messy)


def test_load_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def explain_and_stage(df, *partition_by, **options):
        df.explain("codegen")
        return staged(df, *partition_by, **options)

    monkeypatch.setattr("strongroom.vault.batch.staged", explain_and_stage)
    log = make_change_log(
        session, tmp_path, [user_change(december_day(1), status="active")]
    )
    with decoded_batch(log, model.ALL_VAULT_TABLES, set_aside=True) as batch:
        for satellite in model.SATELLITES:
            build_satellite_rows(satellite, batch.rows[satellite.table]).explain(
                "codegen"
            )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= LARGEST_COMPILED_METHOD_BYTES


def test_audit_counts_rows_orphans_and_duplicates_with_one_key_shuffle(
    vault, load, capsys
):
    tables = [
        model.HUB_ORDER,
        model.HUB_USER,
        model.LINK_ORDER_USER,
        model.SAT_ORDER_DETAILS,
    ]
    order_change = partial(change, "orders", user_external_id="unknown")
    register_source_systems(vault)
    load(
        tables,
        *(
            order_change(december_day(n), order_external_id=key)
            for n, key in enumerate("aab", start=1)
        ),
    )
    vault.table(model.HUB_ORDER).segments.add(vault.read(model.HUB_ORDER).limit(1))
    counts = check_integrity(vault, tables)
    counts.explain()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*hash_key", capsys.readouterr().out
            )
        )
        == 1
    )
    expected = [
        ("hub_source_system", 3, 0, 0),
        ("hub_order", 3, 0, 1),
        ("link_order_user", 2, 2, 0),
        ("sat_order_details", 3, 0, 0),
    ]
    assert_rows_equal(counts, expected)
