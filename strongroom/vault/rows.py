"""Transform source rows into hub, link and satellite rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.keys import hub_key, link_key
from strongroom.functions.measures import EPOCH
from strongroom.functions.sql import string_literals
from strongroom.model.sources import SYSTEMS
from strongroom.model.vault import (
    LOADER_SOURCE,
    PLACEHOLDER_SOURCE,
    REGISTRY,
    REGISTRY_SOURCE,
    Hub,
    Link,
    Satellite,
)
from strongroom.operators.frames import get_first_row_per_key, union_all
from strongroom.vault.batch import SourceRows
from strongroom.vault.store import PRECEDENCE_COLUMNS


def build_registry_rows(spark: SparkSession) -> DataFrame:
    """Build source system rows. Load dates never use wall-clock time, so rebuilds are deterministic."""
    values_sql = ", ".join(
        f"({string_literals(system_id, name)})" for system_id, name in SYSTEMS.items()
    )
    return spark.sql(f"""SELECT /*+ COALESCE(1) */
            md5(id) AS {REGISTRY}_key,
            id AS source_system_id,
            name AS source_system_name,
            {EPOCH} AS load_date,
            '{REGISTRY_SOURCE}' AS record_source
        FROM VALUES {values_sql} AS systems(id, name)""")


def extract_business_keys(hub: Hub, source_df: DataFrame) -> DataFrame:
    """Return each business key in the hub's source table with its earliest load date."""
    return source_df.groupBy(F.expr(f"{hub.business_key} AS business_key")).agg(
        F.expr("min(load_date) AS load_date"), F.expr("false AS is_placeholder")
    )


def extract_keys_with_references(hub: Hub, sources: SourceRows) -> DataFrame:
    """Like :func:`extract_business_keys`, but include keys referenced by other tables.

    A key is a placeholder if the hub's source table has no row for it. ``referrers`` counts the
    referencing tables using a bitmask: each sets one bit, and the hub's source table sets none.
    """
    key_dfs = []
    for table_index, (table, source_df) in enumerate(sources.items()):
        bit_by_column = {
            c: 1 << table_index
            for c, parent in table.references.items()
            if parent == hub.table
        }
        if table == hub.table:
            bit_by_column[hub.business_key] = 0
        key_dfs += [
            source_df.selectExpr(
                f"{column} AS business_key", "load_date", f"{bit} AS table_bit"
            )
            for column, bit in bit_by_column.items()
        ]
    first_seen_sql = "nvl(min(load_date) FILTER (WHERE table_bit = 0), min(load_date))"
    return (
        union_all(key_dfs)
        .filter("business_key != ''")
        .groupBy("business_key")
        .agg(
            F.expr(f"{first_seen_sql} AS load_date"),
            F.expr("min(table_bit) > 0 AS is_placeholder"),
            F.expr("bit_count(bit_or(table_bit)) AS referrers"),
        )
    )


def build_hub_rows(hub: Hub, keys: DataFrame) -> DataFrame:
    return keys.selectExpr(
        f"{hub_key('business_key', hub.table)} AS {hub.key}",
        f"business_key AS {hub.business_key}",
        f"'{hub.table.system}' AS source_system_id",
        f"md5('{hub.table.system}') AS {REGISTRY}_key",
        "load_date",
        f"IF(is_placeholder, '{PLACEHOLDER_SOURCE}', '{LOADER_SOURCE}') AS record_source",
    )


def _with_hash_keys(parent: Hub | Link, df: DataFrame) -> DataFrame:
    if isinstance(parent, Hub):
        key_exprs = {parent.key: hub_key(parent.business_key, parent.table)}
    else:
        hub_columns = zip(parent.hubs, parent.source_columns)
        key_exprs = {hub.key: hub_key(column, hub.table) for hub, column in hub_columns}
        key_exprs[parent.key] = link_key(*key_exprs.values())
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in key_exprs.items())
    )


def build_link_rows(link: Link, source_df: DataFrame) -> DataFrame:
    """Build one row per key pair with its earliest load date. Both keys must be non-empty."""
    key_pairs = (
        source_df.filter(
            " AND ".join(f"{column} != ''" for column in link.source_columns)
        )
        .groupBy(*link.source_columns)
        .agg(F.expr("min(load_date) AS load_date"))
    )
    return _with_hash_keys(link, key_pairs).selectExpr(
        link.key,
        *(hub.key for hub in link.hubs),
        "load_date",
        f"'{LOADER_SOURCE}' AS record_source",
    )


def build_satellite_rows(satellite: Satellite, source_df: DataFrame) -> DataFrame:
    """Build one row per version or event, without forward-filling attributes."""
    predicates = [
        "NOT is_bare",
        *(f"{name} IS NOT NULL" for name in satellite.mandatory),
    ]
    candidates = _with_hash_keys(
        satellite.parent, source_df.filter(" AND ".join(predicates))
    )
    return get_first_row_per_key(
        candidates, satellite.identity, PRECEDENCE_COLUMNS
    ).selectExpr(
        *satellite.key_columns,
        "load_date",
        f"'{LOADER_SOURCE}' AS record_source",
        *satellite.source_columns,
        "origin",
        "position",
    )
