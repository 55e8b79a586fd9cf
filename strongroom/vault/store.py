"""Vault storage and read API."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.cdc.messages import REJECTED_DDL
from strongroom.functions.sql import timestamp_literal
from strongroom.model.vault import (
    ENTITY_SATELLITES,
    HUBS,
    REGISTRY,
    REGISTRY_DDL,
    Satellite,
    VaultTable,
)
from strongroom.operators import versions
from strongroom.operators.frames import get_first_row_per_key, union_all
from strongroom.operators.skew import join_dimension
from strongroom.sources.change_log import MESSAGE_ID_COLUMNS
from strongroom.storage import files
from strongroom.storage.append_only import SegmentedTable
from strongroom.storage.published import PublishedTable
from strongroom.storage.segments import date_zone_sql, key_zone_sql

# Deduplication order for satellite rows with the same identity: origin 'snapshot' sorts before
# 'stream', then the earliest row in log order takes precedence.
PRECEDENCE_COLUMNS = ("origin", "load_date", "position")
VERSION_TIEBREAKERS = ("origin", "position")

REJECTED_MESSAGES_TABLE = "rejected_messages"
_SNAPSHOT_MARKER = "snapshot_taken_at"


class UnloadedVaultError(RuntimeError):
    """Raised when a run depends on a table that has never been loaded."""


@dataclass(frozen=True)
class Vault:
    """A directory with one insert-only Parquet table per hub, link and satellite.

    Satellite rows store their ``origin`` and log ``position`` so that readers resolve conflicting
    rows deterministically, regardless of load order or batching.
    """

    spark: SparkSession
    path: str

    @property
    def registry(self) -> SegmentedTable:
        return self._table(REGISTRY, REGISTRY_DDL, [f"{REGISTRY}_key"])

    @property
    def rejected(self) -> SegmentedTable:
        return self._table(
            REJECTED_MESSAGES_TABLE, REJECTED_DDL, MESSAGE_ID_COLUMNS, "broker_ts"
        )

    def table(self, spec: VaultTable) -> SegmentedTable:
        """Return the table that loads write to.

        For a changes-only satellite, this is a backing table of all versions: a version identical
        to its predecessor can become a change if a late-arriving version falls between the two.
        """
        if not isinstance(spec, Satellite):
            return self._table(spec.name, spec.ddl, spec.identity)
        name = f"{spec.name}_versions" if spec.changes_only else spec.name
        return self._table(name, spec.ddl, spec.identity, spec.time)

    def require(self, specs: Sequence[VaultTable]) -> None:
        """Raise if any table has not been loaded, since a missing table would read as empty."""
        if missing_tables := [
            spec.name for spec in specs if not self.table(spec).exists()
        ]:
            raise UnloadedVaultError(
                f"{self.path} first needs a full load of {', '.join(missing_tables)}"
            )

    def derived(self, name: str) -> PublishedTable:
        """Return a derived table, which is fully overwritten on each refresh."""
        return PublishedTable(self.spark, f"{self.path}/{name}")

    def snapshot_time(self) -> datetime | None:
        """Return the timestamp of the vault's initial snapshot, or None if it has none."""
        marker_path = f"{self.path}/{_SNAPSHOT_MARKER}"
        if not files.exists(self.spark, marker_path):
            return None
        return datetime.fromisoformat(files.read_text(self.spark, marker_path))

    def record_snapshot(self, snapshot_time: datetime) -> None:
        files.create_text_atomically(
            self.spark, f"{self.path}/{_SNAPSHOT_MARKER}", snapshot_time.isoformat()
        )

    def read(self, spec: VaultTable) -> DataFrame:
        """Read a hub, a link, or a satellite's full history."""
        if not isinstance(spec, Satellite):
            return self.table(spec).read()
        stored_df = self.table(spec).read()
        if spec.event_time:
            history = get_first_row_per_key(
                stored_df, spec.identity, PRECEDENCE_COLUMNS
            )
        elif spec.changes_only:
            history = versions.collapse_unchanged_versions(
                stored_df, [spec.key], spec.attributes, VERSION_TIEBREAKERS
            )
        else:
            history = versions.with_end_dates(
                stored_df, [spec.key], VERSION_TIEBREAKERS
            )
        return history.selectExpr(*spec.columns)

    def publish(self, satellite: Satellite) -> DataFrame:
        """Publish a changes-only satellite's history so far, excluding unchanged versions."""
        return self.derived(satellite.name).replace(self.read(satellite)).read()

    def current(self, satellite: Satellite) -> DataFrame:
        """Return the current version of each key, without computing its history where possible."""
        if satellite.changes_only:
            return (
                self.read(satellite)
                .filter("load_end_date IS NULL")
                .drop("load_end_date")
            )
        stored_df = self.table(satellite).read()
        return versions.get_latest_versions(
            stored_df, [satellite.key], VERSION_TIEBREAKERS
        ).drop(*VERSION_TIEBREAKERS)

    def as_of(self, satellite: Satellite, timestamp: datetime) -> DataFrame:
        """Return the version of each key that was active at ``timestamp``."""
        if satellite.changes_only:
            validity_predicate = f"load_date <= {timestamp_literal(timestamp)} AND nvl(load_end_date > {timestamp_literal(timestamp)}, true)"
            return self.read(satellite).filter(validity_predicate)
        as_of_versions = versions.get_versions_as_of(
            self.table(satellite).read(),
            [satellite.key],
            timestamp,
            VERSION_TIEBREAKERS,
        )
        return as_of_versions.selectExpr(*satellite.columns)

    def entity_keys(self) -> DataFrame:
        """Union all seven hubs into a common schema."""
        return union_all(
            self.read(hub).selectExpr(
                f"'{hub.table.name}' AS source_table",
                f"'{hub.name}' AS hub_name",
                f"{hub.key} AS hub_key",
                f"{hub.business_key} AS business_key",
                "source_system_id",
                f"{REGISTRY}_key",
                "record_source",
                "load_date",
            )
            for hub in HUBS
        )

    def entity_rows(self, columns: Sequence[str] = ()) -> DataFrame:
        """Union the stored rows of the seven entity satellites. ``columns`` must exist in each."""
        return union_all(
            self.table(satellite)
            .read()
            .selectExpr(
                f"'{satellite.table.name}' AS source_table",
                f"{satellite.key} AS hub_key",
                "load_date",
                *VERSION_TIEBREAKERS,
                *columns,
            )
            for satellite in ENTITY_SATELLITES
        )

    def entity_history(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return every entity version with its end date, business key and source system."""
        key_columns = ["source_table", "hub_key"]
        stored_df = self.entity_rows(columns)
        history = versions.with_end_dates(
            stored_df, key_columns, VERSION_TIEBREAKERS
        ).drop("position")
        business_keys = self.entity_keys().selectExpr(
            *key_columns, "business_key", "source_system_id"
        )
        return join_dimension(history, business_keys, key_columns, counted_in=stored_df)

    def _table(
        self,
        name: str,
        ddl: str,
        key_columns: Sequence[str],
        time_column: str | None = None,
    ) -> SegmentedTable:
        zone_sql = (
            date_zone_sql(time_column) if time_column else key_zone_sql(key_columns[0])
        )
        return SegmentedTable(
            self.spark, f"{self.path}/{name}", ddl, key_columns, zone=zone_sql
        )
