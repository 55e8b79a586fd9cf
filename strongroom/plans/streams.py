"""Streaming jobs.

Each job processes all available input and returns the resulting table. Rerunning with the same
``out_dir`` processes only new input. Set ``every`` to a trigger interval, such as '1 minute', to
keep the job running. Set ``kafka_servers`` to consume from Kafka instead of the change log in
``data_dir``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from strongroom.model.sources import ENTITY_TABLES, ORDERS, SHIPMENTS
from strongroom.model.vault import ENTITY_VAULT_TABLES, ALL_VAULT_TABLES
from strongroom.plans.calendar import EXPORT_TIME, REPORT_YEAR, YEAR_END_CLOSE
from strongroom.sources.change_log import (
    read_change_log,
    split_by_arrival,
    stream_changes,
)
from strongroom.sources.exports import read_exports, stream_export
from strongroom.storage.scratch import resolve_output_dir
from strongroom.streaming.archive import RawArchive
from strongroom.streaming.loader import load_change_stream, simulate_restarts
from strongroom.streaming.shipments import CurrentShipments, OrderShipmentMatches
from strongroom.streaming.totals import StreamingPurchaseTotals, StreamingRetention
from strongroom.vault.audit import summarize_entities
from strongroom.vault.load import VaultLoader, register_source_systems
from strongroom.vault.store import Vault

_VERSION_COLUMNS = (
    "source_table",
    "hub_key",
    "load_date",
    "load_end_date",
    "business_key",
)


def vault_load_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    kafka_servers: str | None = None,
    whole_vault: bool = False,
) -> DataFrame:
    """Run the loader service, streaming changes into the seven hubs and their satellites.

    Set ``whole_vault`` to also load the links and all other satellites.
    """
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    stream = stream_changes(spark, data_dir, kafka_servers)
    load_change_stream(
        vault, stream, ALL_VAULT_TABLES if whole_vault else ENTITY_VAULT_TABLES, every
    )
    audit_columns = ("record_source", "updated_at", "updated_by")
    return vault.entity_history(audit_columns).selectExpr(
        *_VERSION_COLUMNS, "source_system_id", *audit_columns
    )


def vault_snapshot_then_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    export_time: datetime = EXPORT_TIME,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Bootstrap the vault from a one-time export snapshot, then stream subsequent changes."""
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    exports = read_exports(spark, data_dir, ENTITY_TABLES)
    snapshot_time = VaultLoader(vault, ENTITY_VAULT_TABLES).load_snapshot(
        exports, export_time
    )
    stream = stream_changes(spark, data_dir, kafka_servers)
    load_change_stream(vault, stream, every=every, after=snapshot_time)
    return vault.entity_history(["updated_at"]).selectExpr(
        *_VERSION_COLUMNS, "origin", "updated_at"
    )


def vault_stream_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_at: datetime = YEAR_END_CLOSE,
    overlap_days: int = 1,
) -> DataFrame:
    """Simulate loader restarts with overlapping input, then no input, and return counts per run."""
    change_log = read_change_log(spark, data_dir)
    initial_df, _ = split_by_arrival(change_log, stop_at)
    _, restart_df = split_by_arrival(change_log, stop_at - timedelta(days=overlap_days))
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    return simulate_restarts(vault, [initial_df, restart_df, None])


def stream_raw_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Archive each subscribed message exactly once, by table and day, and return message counts."""
    archive = RawArchive(spark, resolve_output_dir(spark, out_dir))
    archive.follow(stream_changes(spark, data_dir, kafka_servers), every)
    return archive.contents()


def vault_rebuild_from_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rebuilt_dir: str | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Update the raw archive, build a new vault from the archive alone, and return entity counts.

    Use this to recover from a bad load when the broker no longer retains the old messages.
    """
    archive = RawArchive(spark, resolve_output_dir(spark, out_dir))
    archive.follow(stream_changes(spark, data_dir, kafka_servers))
    vault = Vault(spark, resolve_output_dir(spark, rebuilt_dir))
    register_source_systems(vault)
    VaultLoader(vault, ENTITY_VAULT_TABLES).load_changes(
        archive.messages(ENTITY_TABLES)
    )
    return summarize_entities(vault)


def stream_current_shipments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Maintain a table of current shipment versions, tolerating late and duplicate messages."""
    shipments = CurrentShipments(spark, resolve_output_dir(spark, out_dir))
    shipments.follow(stream_changes(spark, data_dir, kafka_servers), every)
    return shipments.read()


def stream_purchase_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Update purchase totals incrementally, retracting values superseded by later changes."""
    totals = StreamingPurchaseTotals(spark, resolve_output_dir(spark, out_dir))
    totals.follow(stream_changes(spark, data_dir, kafka_servers), every)
    return totals.read()


def stream_order_shipment_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the order and shipment streams, including records that are still unmatched."""
    matches = OrderShipmentMatches(spark, resolve_output_dir(spark, out_dir))
    orders = stream_export(spark, data_dir, ORDERS)
    matches.follow(orders, stream_export(spark, data_dir, SHIPMENTS), every)
    return matches.read()


def stream_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Update a year's cohort retention from the order stream, tolerating out-of-order arrivals."""
    retention = StreamingRetention(spark, resolve_output_dir(spark, out_dir), year)
    retention.follow(stream_export(spark, data_dir, ORDERS), every)
    return retention.read()
