"""Maintain a current-state replica of a source table, without history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from strongroom.cdc.changes import LOG_ORDER, read_changes_and_deletes
from strongroom.cdc.messages import IS_CHANGE, IS_DELETE
from strongroom.functions.sql import timestamp_literal
from strongroom.model.sources import SourceTable
from strongroom.operators.frames import get_first_row_per_key
from strongroom.storage.scratch import materialize


def merge_changes(
    replica: DataFrame, log: DataFrame, table: SourceTable, since: datetime
) -> DataFrame:
    """Merge each key's latest CDC event at or after ``since`` into an entity table's replica.

    A change upserts the whole row, and a delete removes it. The ``merge_action`` column gives
    each row's status relative to the export that seeded the replica.
    """
    candidates = read_changes_and_deletes(log, [table], table.columns).filter(
        f"({IS_DELETE} OR NOT is_bare) AND change_time >= {timestamp_literal(since)}"
    )
    key_columns = list(table.key)
    latest_events = materialize(
        get_first_row_per_key(
            candidates, key_columns, [f"{name} DESC" for name in LOG_ORDER]
        )
    )

    # Unlike a full outer join, these two joins avoid shuffling the replica when few keys change.
    unchanged = replica.join(latest_events, key_columns, "left_anti")
    matched = replica.join(latest_events, key_columns, "left_semi").select(
        *key_columns, "merge_action"
    )
    upserts = (
        latest_events.filter(IS_CHANGE)
        .join(matched, key_columns, "left")
        .selectExpr(
            *table.columns, "IF(merge_action != 'inserted', 'updated', 'inserted')"
        )
    )
    return unchanged.union(upserts)
