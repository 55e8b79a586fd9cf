"""A single broker stream that feeds both the raw archive and a vault bootstrapped from a snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from strongroom.cdc.envelopes import is_selected
from strongroom.cdc.messages import IS_REJECTED, read_messages
from strongroom.functions.sql import timestamp_literal
from strongroom.model.sources import ENTITY_TABLES
from strongroom.model.vault import ENTITY_VAULT_TABLES
from strongroom.operators.timeline import Timeline
from strongroom.sources.change_log import LOG_COLUMNS, MESSAGE_ID_COLUMNS, stream_broker
from strongroom.sources.exports import Exports
from strongroom.storage.scratch import staged
from strongroom.streaming.archive import METADATA_COLUMNS, RawArchive
from strongroom.streaming.runner import run_stream
from strongroom.vault.load import VaultLoader, register_source_systems
from strongroom.vault.store import VERSION_TIEBREAKERS, Vault

_VERSION_COLUMNS = ("hub_key", "load_date", "previous_load_date")


def get_message_outcomes(archive: RawArchive, vault: Vault) -> DataFrame:
    """Return each archived message's outcome and, if loaded, its version and the previous one."""
    order_by = ["load_date", *VERSION_TIEBREAKERS]
    loaded_versions = (
        Timeline(
            vault.entity_rows(),
            ["source_table", "hub_key"],
            order_by,
            distinct_on=["load_date"],
        )
        .neighbours(previous={"previous_load_date": "load_date"})
        .filter("origin = 'stream'")
        .select(*(f"position.{name}" for name in MESSAGE_ID_COLUMNS), *_VERSION_COLUMNS)
    )
    outcome_sql = f"""CASE
        WHEN kind IN ('tombstone', 'delete') THEN kind
        WHEN {IS_REJECTED} THEN 'rejected'
        WHEN NOT {is_selected("source_table", ENTITY_TABLES, strays=False)} THEN 'other_table'
        WHEN change_time <= {timestamp_literal(vault.snapshot_time())} THEN 'before_snapshot'
        WHEN is_bare THEN 'bare'
        WHEN hub_key IS NULL THEN 'same_time'
        ELSE 'loaded' END AS outcome"""
    # Put the offset first: the join sorts on a prefix of its first key, and all topics share a prefix.
    return (
        archive.meanings()
        .join(loaded_versions, list(reversed(MESSAGE_ID_COLUMNS)), "left")
        .selectExpr(*MESSAGE_ID_COLUMNS, outcome_sql, *_VERSION_COLUMNS)
    )


def archive_and_load(
    vault: Vault,
    broker: str | DataFrame,
    exports: Exports,
    export_time: datetime,
    every: str | None = None,
) -> DataFrame:
    """Bootstrap the vault from the exports once, then archive all messages and load the newer ones.

    ``broker`` is a broker address or a stream of broker records. Both sinks share one checkpoint,
    and each batch is archived before it is loaded, so loaded changes can always be rebuilt from
    the archive. Each message is decoded once and reused for the archive, vault and outcomes.
    """
    register_source_systems(vault)
    archive = RawArchive(vault.spark, vault.path)
    loader = VaultLoader(vault, ENTITY_VAULT_TABLES, set_aside=True)
    snapshot_time = loader.load_snapshot(exports, export_time)

    def write_batch(log: DataFrame, _batch_id: int) -> None:
        decoded_df = read_messages(log, strays=True).selectExpr(
            *LOG_COLUMNS,
            *METADATA_COLUMNS,
            "lsn",
            f"IF({loader.takes(after=snapshot_time)}, fields, NULL) AS fields",
            f"IF({IS_REJECTED}, message_value, NULL) AS rejected_value",
        )
        with staged(decoded_df) as messages:
            archive.add(messages)
            # The loader stores raw payloads only for rejected messages, so avoid scanning the rest.
            pruned_df = messages.withColumn("message_value", messages.rejected_value)
            loader.load_messages(pruned_df, after=snapshot_time)

    stream = stream_broker(vault.spark, broker)
    run_stream(stream, write_batch, vault.path, "archive_and_load", every)
    return get_message_outcomes(archive, vault)
