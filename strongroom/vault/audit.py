"""Row counts and integrity checks computed from the stored tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from strongroom.functions.sql import string_literals
from strongroom.model.sources import ENTITY_TABLES
from strongroom.model.vault import REGISTRY, ALL_VAULT_TABLES, Satellite, VaultTable
from strongroom.operators.frames import union_all
from strongroom.vault.store import Vault


def _read_key_rows(vault: Vault, spec: VaultTable) -> DataFrame:
    """Return one row per logical row of the table, with at least its hash key columns."""
    if not isinstance(spec, Satellite):
        return vault.read(spec)
    if spec.changes_only:
        published_table = vault.derived(spec.name)
        return published_table.read() if published_table.exists() else vault.read(spec)
    return vault.table(spec).read().selectExpr(*spec.identity).distinct()


def _get_key_owners(spec: VaultTable) -> tuple[str, ...]:
    """Return the names of the tables that define this table's hash keys."""
    return (
        spec.parent_names
        if isinstance(spec, Satellite)
        else (spec.name, *spec.parent_names)
    )


def _build_key_roles(
    owners_by_table: Mapping[str, Sequence[str]],
) -> dict[str, dict[str, str]]:
    """Map each table and key column to SQL for two indexes: the key's ``owner`` and the table's ``slot``.

    Slot 0 is the owning table, and subsequent slots are the tables that reference it.
    """
    tables_by_owner: dict[str, list[str]] = {}
    roles: dict[str, dict[str, str]] = {name: {} for name in owners_by_table}
    for name in owners_by_table:
        for owner in owners_by_table[name]:
            slots = tables_by_owner.setdefault(owner, [owner])
            if name != owner:
                slots.append(name)
            roles[name][
                f"{owner}_key"
            ] = f"{list(tables_by_owner).index(owner)}, {slots.index(name)}"
    return roles


def _extract_key_usages(df: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Unpivot the key columns into one row per hash key that a row defines or references."""
    stack_args = ", ".join(f"{column}, {role}" for column, role in roles.items())
    return df.selectExpr(
        f"stack({len(roles)}, {stack_args}) AS (hash_key, owner, slot)"
    )


def _count_usages_by_role(usages: DataFrame, slots: range) -> DataFrame:
    """Count usages, orphaned references and the owner's duplicate keys per owner and used slot."""
    totals_sql = ", ".join(f"""struct({slot} AS slot, sum(uses_{slot}) AS uses,
            sum(IF(uses_0 = 0, uses_{slot}, 0)) AS orphans)""" for slot in slots)
    return (
        usages.groupBy("hash_key", "owner")
        .agg(*(expr(f"count_if(slot = {slot}) AS uses_{slot}") for slot in slots))
        .groupBy("owner")
        .agg(
            expr(f"array({totals_sql}) AS slots"),
            expr("sum(greatest(uses_0 - 1, 0)) AS repeats"),
        )
        .selectExpr("owner", "repeats", "inline(slots)")
        .filter("uses > 0")
    )


def check_integrity(
    vault: Vault, tables: Sequence[VaultTable] = ALL_VAULT_TABLES
) -> DataFrame:
    """Count rows, orphaned references and duplicate keys for each non-empty table.

    All usages of a hash key are aggregated into one row of counters, avoiding a join per reference.
    Partial aggregation runs before the shuffle, so even heavily skewed keys add no extra cost.
    """
    dfs_by_table = {REGISTRY: vault.registry.read()} | {
        t.name: _read_key_rows(vault, t) for t in tables
    }
    roles = _build_key_roles(
        {REGISTRY: (REGISTRY,)} | {t.name: _get_key_owners(t) for t in tables}
    )
    usages = union_all(
        _extract_key_usages(dfs_by_table[name], roles[name]) for name in dfs_by_table
    )
    reference_counts = Counter(
        parent for table in tables for parent in table.parent_names
    )
    values_sql = ", ".join(
        f"({role}, '{name}', {i == 0})"
        for name in roles
        for i, role in enumerate(roles[name].values())
    )
    role_lookup = vault.spark.sql(
        f"VALUES {values_sql} AS roles(owner, slot, table_name, is_first_key)"
    )
    return (
        _count_usages_by_role(
            usages, range(1 + max(reference_counts.values(), default=0))
        )
        .join(broadcast(role_lookup), ["owner", "slot"])
        .groupBy("table_name")
        .agg(
            expr("sum(IF(is_first_key, uses, 0)) AS row_count"),
            expr("sum(orphans) AS orphan_rows"),
            expr("sum(IF(slot = 0, repeats, 0)) AS repeated_keys"),
        )
    )


def summarize_entities(vault: Vault) -> DataFrame:
    """Return hub row, version and open version counts and the latest load date per entity table."""
    table_names_sql = string_literals(*(table.name for table in ENTITY_TABLES))
    tables = vault.spark.sql(
        f"SELECT explode(array({table_names_sql})) AS source_table"
    )
    hub_rows = vault.entity_keys().selectExpr("source_table", "hub_name")
    version_stats = (
        vault.entity_rows()
        .groupBy("source_table", "hub_key")
        .agg(
            expr("count(DISTINCT load_date) AS versions"),
            expr("max(load_date) AS latest"),
        )
    )
    return (
        union_all([tables, hub_rows, version_stats])
        .groupBy("source_table")
        .agg(
            expr("count(hub_name) AS hub_rows"),
            expr("nvl(sum(versions), 0) AS versions"),
            expr("count(latest) AS open_versions"),
            expr("max(latest) AS last_load_date"),
        )
    )
