"""Load all seven hubs concurrently and report the inserted keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from strongroom.cdc.changes import (
    ENTITY_KEY_COLUMNS,
    LOG_ORDER,
    read_changes_and_deletes,
)
from strongroom.cdc.messages import IS_CHANGE
from strongroom.functions.keys import ENTITY_HUB_KEY
from strongroom.model.sources import ENTITY_TABLES
from strongroom.model.vault import HUBS, Hub
from strongroom.operators.frames import get_first_row_per_key, union_all
from strongroom.session import run_concurrently
from strongroom.storage.scratch import materialize
from strongroom.vault.batch import SourceRows
from strongroom.vault.rows import build_hub_rows, extract_keys_with_references
from strongroom.vault.store import Vault


def _insert_hub_keys(vault: Vault, keys: DataFrame) -> None:
    """Insert keys from multiple entities, routing each to a hub by ``source_table``."""

    def load_hub(hub: Hub) -> None:
        vault.table(hub).insert(
            build_hub_rows(hub, keys.filter(f"source_table = '{hub.table.name}'"))
        )

    run_concurrently(vault.spark, [partial(load_hub, hub) for hub in HUBS])


def add_new_keys(vault: Vault, change_log: DataFrame) -> DataFrame:
    """Insert keys that have a change but no hub row, and return them with their first change."""
    changes = read_changes_and_deletes(change_log, ENTITY_TABLES).filter(IS_CHANGE)
    first_changes = get_first_row_per_key(
        changes, ENTITY_KEY_COLUMNS, LOG_ORDER
    ).select(*ENTITY_KEY_COLUMNS, "op", "change_time")
    new_keys = materialize(
        first_changes.join(vault.entity_keys(), list(ENTITY_KEY_COLUMNS), "left_anti")
    )
    _insert_hub_keys(
        vault,
        new_keys.selectExpr("*", "change_time AS load_date", "false AS is_placeholder"),
    )
    return new_keys.selectExpr(
        "source_table",
        f"{ENTITY_HUB_KEY} AS hub_key",
        "business_key",
        "op AS first_op",
        "change_time AS first_change_time",
    )


def add_referenced_keys(vault: Vault, sources: SourceRows) -> DataFrame:
    """Insert all business and foreign keys, and return those seen only as foreign keys."""
    keys = materialize(
        union_all(
            extract_keys_with_references(hub, sources).selectExpr(
                f"'{hub.name}' AS hub_name", f"'{hub.table.name}' AS source_table", "*"
            )
            for hub in HUBS
        )
    )
    _insert_hub_keys(vault, keys)
    return keys.filter("is_placeholder").selectExpr(
        "hub_name", f"{ENTITY_HUB_KEY} AS hub_key", "business_key", "referrers"
    )
