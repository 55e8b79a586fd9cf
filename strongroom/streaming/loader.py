"""The loader service, which keeps a vault up to date from the change stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from zlib import crc32

from pyspark.sql import DataFrame

from strongroom.model.vault import ENTITY_VAULT_TABLES, Link, VaultTable
from strongroom.operators.frames import union_all
from strongroom.sources.change_log import get_change_log_path, stream_change_log
from strongroom.storage.scratch import materialize
from strongroom.streaming.runner import run_stream
from strongroom.vault.audit import summarize_entities
from strongroom.vault.load import VaultLoader, register_source_systems
from strongroom.vault.store import Vault


def load_change_stream(
    vault: Vault,
    stream: DataFrame,
    targets: Sequence[VaultTable] = ENTITY_VAULT_TABLES,
    every: str | None = None,
    after: datetime | None = None,
) -> None:
    """Load each micro-batch exactly as a batch load would, and quarantine invalid messages.

    The stream is stateless and has no watermark, so late messages are never dropped. Each set of
    targets has its own checkpoint, so new targets are backfilled from the earliest message.
    """
    register_source_systems(vault)
    has_links = any(isinstance(target, Link) for target in targets)
    loader = VaultLoader(vault, targets, set_aside=True, placeholders=has_links)
    checkpoint_name = f"loader_{crc32(' '.join(sorted(target.name for target in targets)).encode()):08x}"
    run_stream(
        stream,
        lambda log, _: loader.load_changes(log, after),
        vault.path,
        checkpoint_name,
        every,
    )


def simulate_restarts(vault: Vault, batches: Sequence[DataFrame | None]) -> DataFrame:
    """Simulate outages by restarting the loader for each batch, and return the counts after each run.

    Each batch is written to the vault's inbox directory; None means a restart with no new input.
    Every run starts a new query that recovers only from the checkpoint and the stored tables.
    """
    inbox_path = f"{vault.path}/inbox"
    reports = []
    for run, messages in enumerate(batches, start=1):
        if messages is not None:
            messages.write.mode("append").parquet(get_change_log_path(inbox_path))
        load_change_stream(vault, stream_change_log(vault.spark, inbox_path))
        reports.append(
            materialize(summarize_entities(vault)).selectExpr(f"{run} AS run", "*")
        )
    return union_all(reports)
