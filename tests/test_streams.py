"""Streams reach their defined result however the input is cut or dated, and despite a crash."""

from __future__ import annotations

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from strongroom.cdc.envelopes import open_envelopes
from strongroom.model.sources import ENTITY_TABLES
from strongroom.model.vault import SAT_ORDER_FINANCIAL
from strongroom.plans import streams
from strongroom.plans.registry import JOBS
from strongroom.sources.change_log import stream_change_log
from strongroom.sources.exports import read_exports
from strongroom.streaming.archive import RawArchive
from strongroom.streaming.broker import archive_and_load
from strongroom.vault.audit import check_integrity
from strongroom.vault.store import Vault
from tests.builders import (
    change,
    december_day,
    make_log_record,
    land_file,
    land_messages,
    make_change_log,
    write_shop_exports,
)
from tests.compare import assert_matches_definition, assert_rows_equal

NUM_PARTS = 3
STREAMED_TABLES = {
    "vault_load_stream": ["change_events"],
    "stream_raw_archive": ["change_events"],
    "stream_current_shipments": ["change_events"],
    "stream_purchase_totals": ["change_events"],
    "stream_order_shipment_match": ["shop_orders", "shipments"],
    "stream_cohort_retention": ["shop_orders"],
}


def land_part(data_dir, inbox, tables, part):
    """Let a random third of each table arrive, in a file dated a month before the last."""
    for name in tables:
        rows = pq.read_table(f"{data_dir}/{name}.parquet")
        parts = np.random.default_rng(len(name)).integers(NUM_PARTS, size=len(rows))
        land_file(
            rows.filter(parts == part), f"{inbox}/{name}.parquet", days_old=30 * part
        )


def crash_after_each_write(monkeypatch):
    """Fail a stream at the worst moment: its batch is stored, but not yet noted as done."""
    register = DataStreamWriter.foreachBatch

    def register_crashing(writer, write_batch):
        def write_and_crash(batch, batch_id):
            write_batch(batch, batch_id)
            raise OSError("made-up power cut")

        return register(writer, write_and_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", register_crashing)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_shuffled_batches_with_a_crash(spark, messy, tmp_path, monkeypatch, job):
    inbox = f"{tmp_path}/inbox"
    out_dir = f"{tmp_path}/warehouse"
    land_part(messy, inbox, STREAMED_TABLES[job], 0)
    JOBS[job](spark, inbox, out_dir)

    land_part(messy, inbox, STREAMED_TABLES[job], 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        crash_after_each_write(patch)
        JOBS[job](spark, inbox, out_dir)

    land_part(messy, inbox, STREAMED_TABLES[job], 2)
    assert_matches_definition(JOBS[job](spark, inbox, out_dir), job, messy)


def test_a_running_service_takes_files_as_they_land(spark, messy, tmp_path):
    inbox = f"{tmp_path}/inbox"
    land_part(messy, inbox, ["shop_orders"], 0)
    with ThreadPoolExecutor(1) as pool:
        service = pool.submit(
            streams.stream_cohort_retention, spark, inbox, every="1 second"
        )
        while not (spark.streams.active or service.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for part in range(1, NUM_PARTS):
                query.processAllAvailable()
                land_part(messy, inbox, ["shop_orders"], part)
            # The first call may be answered by a trigger that listed the folder before the landing.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_definition(service.result(), "stream_cohort_retention", messy)


def test_the_snapshot_is_taken_only_once(spark, messy, tmp_path):
    inbox = f"{tmp_path}/inbox"
    out_dir = f"{tmp_path}/warehouse"
    shutil.copytree(messy, inbox, ignore=shutil.ignore_patterns("change_events.*"))
    land_part(messy, inbox, ["change_events"], 0)
    streams.vault_snapshot_then_stream(spark, inbox, out_dir)
    for part in range(1, NUM_PARTS):
        land_part(messy, inbox, ["change_events"], part)
    later = datetime(2025, 1, 20)
    again = streams.vault_snapshot_then_stream(spark, inbox, out_dir, export_time=later)
    assert_matches_definition(again, "vault_snapshot_then_stream", messy)


def test_the_stream_can_fill_the_whole_vault(spark, messy, tmp_path):
    vault = Vault(spark, str(tmp_path))
    streams.vault_load_stream(spark, messy, vault.path, whole_vault=True)
    assert (
        check_integrity(vault).filter("orphan_rows = 0 AND repeated_keys = 0").count()
        == 30
    )
    assert_matches_definition(
        vault.read(SAT_ORDER_FINANCIAL), "sat_order_financial", messy
    )


def test_a_large_archive_drops_repeats_from_earlier_batches(strained, messy, tmp_path):
    inbox = f"{tmp_path}/inbox"
    out_dir = f"{tmp_path}/warehouse"
    for part in range(NUM_PARTS):
        land_part(messy, inbox, ["change_events"], part)
    archive = RawArchive(strained, out_dir)
    archive.follow(stream_change_log(strained, inbox, batch_bytes=1))
    assert_matches_definition(archive.contents(), "stream_raw_archive", messy)


def test_one_broker_stream_feeds_archive_and_vault_across_a_crash(
    spark, tmp_path, monkeypatch
):
    user = partial(change, "users", user_external_id="u1", status="active")
    outcomes = [
        (user(december_day(12), lsn=2), "same_time", None),
        (user(december_day(10)), "before_snapshot", None),
        (user(december_day(12), lsn=1), "loaded", december_day(11)),
        (user(december_day(11)), "loaded", december_day(10)),
        (user(december_day(13), status=None), "bare", None),
        (user(december_day(14), op="d"), "delete", None),
        (
            change("user_status_history", december_day(1), user_external_id="u1"),
            "other_table",
            None,
        ),
        (make_log_record("users", "{"), "rejected", None),
        (make_log_record("users", None), "tombstone", None),
    ]
    messages = [message for message, *_ in outcomes]
    inbox = write_shop_exports(
        tmp_path / "inbox", shop_users=[{"user_external_id": "u1"}]
    )

    def run():
        records = stream_change_log(spark, inbox).selectExpr(
            *("topic", "partition_id AS partition", "log_offset AS offset"),
            *("BINARY(message_key) AS key", "BINARY(message_value) AS value"),
            "TIMESTAMP(broker_ts) AS timestamp",
        )
        exports = read_exports(spark, inbox, ENTITY_TABLES)
        return archive_and_load(
            Vault(spark, f"{tmp_path}/warehouse"), records, exports, december_day(10)
        )

    land_messages(inbox, messages[:2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        crash_after_each_write(patch)
        run()
    land_messages(inbox, messages)
    found = (
        run().orderBy("log_offset").select("outcome", "previous_load_date").collect()
    )
    assert found == [outcome[1:] for outcome in outcomes]


def test_archive_vault_and_outcomes_share_one_decoding(spark, tmp_path, monkeypatch):
    # The broken texts are made up for the test.
    messages = [
        change("users", december_day(11), user_external_id="u1", status="active"),
        make_log_record("users", "{cut"),
        make_log_record("order_items", "{of a table that is not loaded"),
    ]
    inbox = land_messages(write_shop_exports(tmp_path / "inbox"), messages)
    records = stream_change_log(spark, inbox).selectExpr(
        *("topic", "partition_id AS partition", "log_offset AS offset"),
        *("BINARY(message_key) AS key", "BINARY(message_value) AS value"),
        "TIMESTAMP(broker_ts) AS timestamp",
    )
    opened = []

    def count_and_open(log, tables, strays):
        opened.append(log.count())
        return open_envelopes(log, tables, strays)

    for module in ("envelopes", "messages"):
        monkeypatch.setattr(f"strongroom.cdc.{module}.open_envelopes", count_and_open)
    vault = Vault(spark, f"{tmp_path}/warehouse")
    found = archive_and_load(
        vault, records, read_exports(spark, inbox, ENTITY_TABLES), december_day(10)
    )
    assert_rows_equal(
        found.select("outcome"), [("loaded",), ("rejected",), ("rejected",)]
    )
    assert_rows_equal(
        vault.rejected.read().select("reason", "message_value"), [("malformed", "{cut")]
    )
    assert sum(opened) == len(messages)


def test_messages_archived_without_their_meaning_are_decoded_on_reading(
    spark, tmp_path
):
    old, new = (
        change("users", december_day(number), user_external_id="u1")
        for number in (1, 2)
    )
    folder = f"{tmp_path}/raw_messages/table_folder=users/arrival_date={old['broker_ts'].date()}"
    make_change_log(spark, tmp_path, [old]).selectExpr(
        "*", "'users' AS source_table"
    ).write.parquet(folder)
    archive = RawArchive(spark, str(tmp_path))
    archive.write_batch(make_change_log(spark, tmp_path, [old, new, new]), 0)
    assert_rows_equal(
        archive.meanings().select("source_table", "kind", "change_time", "is_bare"),
        [("users", "change", december_day(number), True) for number in (1, 2)],
    )
