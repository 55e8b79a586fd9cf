"""Idempotent vault loads. Each load inserts only missing rows, so it is safe to rerun."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from strongroom.model.vault import Hub, Link, Satellite, VaultTable
from strongroom.session import run_concurrently
from strongroom.sources.exports import Exports
from strongroom.vault import rows as vault_rows
from strongroom.vault.batch import (
    Batch,
    SourceRows,
    decoded_batch,
    needed_message_predicate,
    staged_batch,
)
from strongroom.vault.store import PRECEDENCE_COLUMNS, Vault


def register_source_systems(vault: Vault) -> None:
    vault.registry.insert(vault_rows.build_registry_rows(vault.spark))


@dataclass(frozen=True)
class VaultLoader:
    """Loader for a set of vault tables. Deletes are ignored to preserve history.

    - ``set_aside`` quarantines messages that cannot be loaded.
    - ``placeholders`` also inserts hub rows for keys seen only as foreign keys.
    - ``keep_stored`` retains a stored version even if a late-arriving conflicting version precedes
      it in log order. When disabled, the result is independent of how the log is batched.
    """

    vault: Vault
    targets: Sequence[VaultTable]
    set_aside: bool = False
    placeholders: bool = False
    keep_stored: bool = False

    def load_changes(
        self, change_log: DataFrame, after: datetime | None = None
    ) -> None:
        """Load any subset of the change log, optionally only changes later than ``after``."""
        with decoded_batch(
            change_log, self.targets, set_aside=self.set_aside, after=after
        ) as batch:
            self.load_batch(batch)

    def takes(self, after: datetime | None = None) -> str:
        """Return a SQL predicate matching the messages that :meth:`load_messages` needs."""
        return needed_message_predicate(
            [target.table for target in self.targets], self.set_aside, after
        )

    def load_messages(self, messages: DataFrame, after: datetime | None = None) -> None:
        """Like :meth:`load_changes`, but for already decoded messages."""
        with staged_batch(
            messages, self.targets, set_aside=self.set_aside, after=after
        ) as batch:
            self.load_batch(batch)

    def load_with_exports(
        self, change_log: DataFrame, exports: Exports, snapshot_time: datetime
    ) -> None:
        """Load exports and the change log together, preferring the export when both have a row."""
        with decoded_batch(change_log, self.targets, set_aside=self.set_aside) as batch:
            self.load_batch(batch.with_exports(exports, snapshot_time))

    def load_snapshot(self, exports: Exports, snapshot_time: datetime) -> datetime:
        """Bootstrap from exports unless a complete snapshot exists, and return the snapshot time."""
        if existing_snapshot_time := self.vault.snapshot_time():
            self.vault.require(self.targets)
            return existing_snapshot_time
        self.load_batch(Batch().with_exports(exports, snapshot_time))
        self.vault.record_snapshot(snapshot_time)
        return snapshot_time

    def load_batch(self, batch: Batch) -> None:
        """Write all targets concurrently; hash keys make them independent of each other."""
        tasks = [partial(self._load, target, batch.rows) for target in self.targets]
        if batch.rejected is not None:
            tasks.append(partial(self.vault.rejected.insert, batch.rejected))
        run_concurrently(self.vault.spark, tasks)

    def _load(self, target: VaultTable, sources: SourceRows) -> None:
        source_df = sources[target.table]
        table = self.vault.table(target)
        match target:
            case Hub() if self.placeholders:
                keys = vault_rows.extract_keys_with_references(target, sources)
                table.insert(vault_rows.build_hub_rows(target, keys))
            case Hub():
                table.insert(
                    vault_rows.build_hub_rows(
                        target, vault_rows.extract_business_keys(target, source_df)
                    )
                )
            case Link():
                table.insert(vault_rows.build_link_rows(target, source_df))
            case Satellite():
                precedence = () if self.keep_stored else PRECEDENCE_COLUMNS
                table.insert(
                    vault_rows.build_satellite_rows(target, source_df), precedence
                )
