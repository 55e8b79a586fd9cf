"""Read entity versions from a stored warehouse, in the same format as those from the change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strongroom.cdc.changes import version_candidates
from strongroom.model.sources import SourceTable
from strongroom.model.vault import CHANGES_ONLY_SATELLITES, ENTITY_SATELLITES, Satellite
from strongroom.operators.skew import join_dimension
from strongroom.streaming.archive import RawArchive
from strongroom.vault.store import VERSION_TIEBREAKERS, UnloadedVaultError, Vault


def _find_loaded_satellite(
    vault: Vault, tables: Sequence[SourceTable], columns: Sequence[str]
) -> Satellite | None:
    """Return a single satellite covering ``tables`` and ``columns``, if it and its hub are loaded."""
    for satellite in (*ENTITY_SATELLITES, *CHANGES_ONLY_SATELLITES):
        covers_request = list(tables) == [satellite.table] and set(columns) <= set(
            satellite.attributes
        )
        if covers_request and all(
            vault.table(spec).exists() for spec in (satellite, satellite.parent)
        ):
            return satellite
    return None


def _read_satellite_versions(
    vault: Vault, satellite: Satellite, columns: Sequence[str]
) -> DataFrame:
    hub = satellite.parent
    business_keys = vault.read(hub).select(hub.key, hub.business_key)
    joined_df = join_dimension(
        vault.table(satellite).read(),
        business_keys,
        hub.key,
        "inner",
        salt_by="load_date",
    )
    return joined_df.selectExpr(
        f"'{satellite.table.name}' AS source_table",
        f"{hub.business_key} AS business_key",
        "load_date",
        f"struct({', '.join(VERSION_TIEBREAKERS)}) AS position",
        *columns,
    )


def stored_candidates(
    vault: Vault, tables: Sequence[SourceTable], columns: Sequence[str]
) -> DataFrame:
    """Like :func:`version_candidates`, but limited to data already loaded into the warehouse.

    Reads from a satellite when possible, which avoids parsing messages and includes snapshot
    versions. Satellites do not store foreign keys, so those come from the raw archive in the same
    directory, scanning only the data for the requested tables.
    """
    if satellite := _find_loaded_satellite(vault, tables, columns):
        return _read_satellite_versions(vault, satellite, columns)
    archive = RawArchive(vault.spark, vault.path)
    if archive.messages().isEmpty():
        raise UnloadedVaultError(
            f"{vault.path} has neither a raw archive nor a satellite with {', '.join(columns)}"
        )
    return version_candidates(archive.messages(tables), tables, columns)
