"""Invariants the loaders rely on, which any new model definition must also satisfy."""

from __future__ import annotations

from strongroom.model.sources import TABLES
from strongroom.model.vault import HUBS, LINKS, SATELLITES, ALL_VAULT_TABLES


def test_key_is_first_one_or_two_columns():
    for table in TABLES:
        assert table.key in (table.columns[:1], table.columns[:2])


def test_table_names_are_unique_and_parents_exist():
    names = {table.name for table in ALL_VAULT_TABLES}
    assert len(names) == len(HUBS) + len(LINKS) + len(SATELLITES)
    for table in (*LINKS, *SATELLITES):
        assert set(table.parent_names) <= names


def test_vault_maps_all_source_columns_except_changed_by():
    mapped = {
        (target.table, name)
        for target in ALL_VAULT_TABLES
        for name in target.source_columns
    }
    unmapped = [
        (t.name, name)
        for t in TABLES
        for name in t.attributes
        if (t, name) not in mapped
    ]
    assert unmapped == [("user_status_history", "changed_by")]
