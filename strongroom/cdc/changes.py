"""Typed change events for source tables, and the entity versions derived from them.

*Log order* sorts a key's changes by ``change_time``, then by ``position``. A *version* is the first
change with content (``NOT is_bare``) for a given key and change time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from strongroom.cdc.messages import IS_CHANGE, IS_DELETE, read_messages
from strongroom.model.sources import SourceTable
from strongroom.operators.frames import get_first_row_per_key
from strongroom.sources.change_log import ARRIVAL_ORDER

# Sort key: source log sequence number (nulls last), then broker topic, partition and offset.
POSITION = (
    "struct(lsn IS NULL AS no_lsn, lsn, topic, partition_id, log_offset) AS position"
)
LOG_ORDER = ("change_time", "position")
ENTITY_KEY_COLUMNS = ("source_table", "business_key")
HAS_CONTENT = f"{IS_CHANGE} AND NOT is_bare"

# Returns :func:`version_candidates` rows for the given tables and columns, from any backing store.
CandidateReader = Callable[[Sequence[SourceTable], Sequence[str]], DataFrame]


def read_changes_and_deletes(
    log: DataFrame, tables: Sequence[SourceTable], columns: Sequence[str] = ()
) -> DataFrame:
    """Read the tables' changes and deletes, including redeliveries, with typed ``columns``."""
    metadata_columns = ["kind", "is_bare", "op", "change_time", "lsn", POSITION]
    return (
        read_messages(log, tables, columns)
        .filter(f"{IS_CHANGE} OR {IS_DELETE}")
        .selectExpr(*ARRIVAL_ORDER, *ENTITY_KEY_COLUMNS, *metadata_columns, *columns)
    )


def version_candidates(
    log: DataFrame, tables: Sequence[SourceTable], columns: Sequence[str] = ()
) -> DataFrame:
    """Return changes with content, renaming ``change_time`` to ``load_date`` to match satellites.

    Rows with the same key and load date are kept, so callers can deduplicate in their own shuffle.
    """
    return (
        read_messages(log, tables, columns)
        .filter(HAS_CONTENT)
        .selectExpr(*ENTITY_KEY_COLUMNS, "change_time AS load_date", POSITION, *columns)
    )


def get_entity_versions(
    read_candidates: CandidateReader, entity: SourceTable, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``load_date`` of an entity table, with the given ``columns``."""
    (key,) = entity.key
    versions = get_first_row_per_key(
        read_candidates([entity], columns), ["business_key", "load_date"], ["position"]
    )
    return versions.selectExpr(f"business_key AS {key}", "load_date", *columns)
