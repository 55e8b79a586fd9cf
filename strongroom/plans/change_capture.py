"""Change data capture (CDC) jobs that decode and audit the change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.cdc import audit, legacy, profile
from strongroom.cdc.changes import read_changes_and_deletes
from strongroom.cdc.envelopes import get_message_routes
from strongroom.cdc.messages import read_messages, rejected
from strongroom.cdc.replica import merge_changes
from strongroom.model.sources import ORDERS
from strongroom.plans.calendar import EXPORT_TIME
from strongroom.sources.change_log import MESSAGE_ID_COLUMNS, read_change_log
from strongroom.sources.exports import read_export
from strongroom.storage.append_only import AppendOnlyTable
from strongroom.storage.published import PublishedTable
from strongroom.storage.scratch import resolve_output_dir
from strongroom.vault.store import Vault


def cdc_route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the table, operation, source system and timestamp of each flat or nested message."""
    return get_message_routes(read_change_log(spark, data_dir))


def cdc_rejected_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be loaded, with their rejection reason and raw text."""
    quarantine = Vault(spark, resolve_output_dir(spark, out_dir)).rejected
    quarantine.insert(
        rejected(read_messages(read_change_log(spark, data_dir), strays=True))
    )
    return quarantine.read()


def cdc_decode_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one typed row per message that changes or deletes an order."""
    changes = (
        read_changes_and_deletes(
            read_change_log(spark, data_dir), [ORDERS], ORDERS.columns
        )
        .selectExpr(*MESSAGE_ID_COLUMNS, "op", "change_time", "lsn", *ORDERS.columns)
        .distinct()
    )
    path = f"{resolve_output_dir(spark, out_dir)}/order_changes"
    table = AppendOnlyTable(spark, path, changes.schema.toDDL(), MESSAGE_ID_COLUMNS)
    table.insert(changes)
    return table.read()


def cdc_decode_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the input formats and decoded values of each timestamp and date column."""
    return profile.profile_time_formats(read_change_log(spark, data_dir))


def cdc_decode_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every base64 decimal and return control totals per column."""
    return profile.profile_decimals(read_change_log(spark, data_dir))


def cdc_birth_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's decoded birth date with the value stored by the legacy loader."""
    return legacy.compare_birth_date_decodings(read_change_log(spark, data_dir))


def cdc_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate deliveries per topic partition and report the offset to resume from."""
    return audit.count_deliveries(read_change_log(spark, data_dir))


def cdc_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order changes that arrived after a newer change to the same entity."""
    return audit.find_late_changes(read_change_log(spark, data_dir))


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected and missing message fields relative to each table's schema."""
    return audit.detect_schema_drift(read_change_log(spark, data_dir))


def cdc_deleted_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entities deleted in the source systems whose history is retained in the vault."""
    return audit.find_deleted_entities(read_change_log(spark, data_dir))


def cdc_merge_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Seed a replica of the orders table from its export, then merge in subsequent changes."""
    replica = PublishedTable(spark, f"{resolve_output_dir(spark, out_dir)}/orders_copy")
    if not replica.exists():
        replica.replace(
            read_export(spark, data_dir, ORDERS).selectExpr(
                "*", "'kept' AS merge_action"
            )
        )
    change_log = read_change_log(spark, data_dir)
    return replica.replace(
        merge_changes(replica.read(), change_log, ORDERS, since=export_time)
    ).read()
