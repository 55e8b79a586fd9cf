"""End-to-end warehouse builds: a nightly change log batch, or a snapshot followed by streaming."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strongroom.marts import deliveries, purchases
from strongroom.marts.refresh import Mart, refresh_mart
from strongroom.model.sources import ENTITY_TABLES, EXPORTED_EVENT_TABLES, ORDER_ITEMS
from strongroom.model.vault import (
    CHANGES_ONLY_SATELLITES,
    HUBS,
    LINKS,
    REGISTRY,
    SATELLITES,
    ALL_VAULT_TABLES,
)
from strongroom.operators.frames import create_empty_df, union_all
from strongroom.plans.calendar import EXPORT_TIME
from strongroom.session import run_concurrently
from strongroom.sources.change_log import read_change_log, stream_changes
from strongroom.sources.exports import read_exports
from strongroom.storage.scratch import materialize, resolve_output_dir
from strongroom.streaming.loader import load_change_stream
from strongroom.vault.audit import check_integrity
from strongroom.vault.load import VaultLoader, register_source_systems
from strongroom.vault.store import Vault

_MART_BUILDERS: dict[Mart, Callable[[Vault], DataFrame]] = {
    purchases.PURCHASE_MART: purchases.from_vault,
    deliveries.DELIVERY_MART: deliveries.from_vault,
}
_DAILY_SUM_COLUMNS = {
    "purchase": ("purchase_qty", "total_purchase_amount"),
    "delivery": (
        "order_count",
        "total_shipment_qty",
        "delayed_orders_count",
        "unique_customers_count",
    ),
}
_TABLES_BY_LAYER = {
    "hub": [REGISTRY, *(hub.name for hub in HUBS)],
    "link": [link.name for link in LINKS],
    "satellite": [satellite.name for satellite in SATELLITES],
    "mart": [mart.name for mart in _MART_BUILDERS],
}


class VaultIntegrityError(RuntimeError):
    """Raised when the stored vault contains duplicate keys or orphaned references."""


def _validate_and_count(vault: Vault) -> DataFrame:
    counts_df = materialize(check_integrity(vault))
    if violations := counts_df.filter("orphan_rows > 0 OR repeated_keys > 0").collect():
        raise VaultIntegrityError(
            f"the marts are not refreshed, because of {violations}"
        )
    return counts_df


def _refresh_from_vault(vault: Vault, mart: Mart) -> DataFrame:
    return refresh_mart(mart, _MART_BUILDERS[mart](vault), vault.path)


def _refresh_and_count(vault: Vault, mart: Mart) -> DataFrame:
    mart_df = _refresh_from_vault(vault, mart)
    table = mart.table(vault.spark, vault.path)
    stored_df = (
        table.read() if table.exists() else create_empty_df(vault.spark, mart_df.schema)
    )
    return stored_df.selectExpr(f"'{mart.name}' AS table_name", "count(*) AS row_count")


def warehouse_nightly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime | None = None,
    export_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Load and validate all vault tables, overwrite both marts, and return row counts per table.

    Each step either inserts missing rows or replaces a whole table, so an interrupted run is safe
    to rerun. A failed integrity check aborts the run before the marts are refreshed. ``since``
    limits the load to messages that arrived at or after that time and requires a prior full run.
    """
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    if since:
        vault.require(ALL_VAULT_TABLES)
    register_source_systems(vault)
    VaultLoader(
        vault, ALL_VAULT_TABLES, set_aside=True, placeholders=True
    ).load_with_exports(
        read_change_log(spark, data_dir, since),
        read_exports(spark, data_dir, EXPORTED_EVENT_TABLES),
        export_time,
    )
    run_concurrently(
        spark,
        [partial(vault.publish, satellite) for satellite in CHANGES_ONLY_SATELLITES],
    )

    count_dfs = [_validate_and_count(vault)]
    count_dfs += run_concurrently(
        spark, [partial(_refresh_and_count, vault, mart) for mart in _MART_BUILDERS]
    )

    values_sql = ", ".join(
        f"('{name}', '{layer}')"
        for layer in _TABLES_BY_LAYER
        for name in _TABLES_BY_LAYER[layer]
    )
    return (
        spark.sql(f"SELECT * FROM VALUES {values_sql} AS tables(table_name, layer)")
        .join(union_all(count_dfs), "table_name", "left")
        .select("table_name", "layer", "row_count", "orphan_rows")
        .fillna(0)
    )


def warehouse_full_history_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_time: datetime = EXPORT_TIME,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Bootstrap the vault from the exports, catch up with the stream, and overwrite both marts.

    The snapshot is loaded once and includes the links, so the marts cover history that predates the
    change log. Subsequent runs process only new messages. Returns daily totals for both marts.
    """
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    exports = read_exports(spark, data_dir, [*ENTITY_TABLES, ORDER_ITEMS])
    targets = [target for target in ALL_VAULT_TABLES if target.table in exports]
    snapshot_time = VaultLoader(vault, targets, placeholders=True).load_snapshot(
        exports, export_time
    )
    load_change_stream(
        vault,
        stream_changes(spark, data_dir, kafka_servers),
        targets,
        after=snapshot_time,
    )

    mart_dfs = run_concurrently(
        spark, [partial(_refresh_from_vault, vault, mart) for mart in _MART_BUILDERS]
    )
    combined_df = union_all(
        mart_df.selectExpr(
            f"{mart.date_column} AS business_date", f"1 AS {prefix}_rows", *sum_columns
        )
        for mart, mart_df, (prefix, sum_columns) in zip(
            _MART_BUILDERS, mart_dfs, _DAILY_SUM_COLUMNS.items()
        )
    )
    agg_exprs = (
        expr(f"nvl(sum({column}), 0) AS {column}") for column in combined_df.columns[1:]
    )
    return combined_df.groupBy("business_date").agg(*agg_exprs)
