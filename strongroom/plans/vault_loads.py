"""Jobs that load hubs, links and business vault tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.model.sources import ENTITY_TABLES, EXPORTED_EVENT_TABLES, USERS
from strongroom.model.vault import HUBS, LINKS, REGISTRY
from strongroom.operators.frames import union_all
from strongroom.plans.calendar import EXPORT_TIME
from strongroom.sources.change_log import read_change_log
from strongroom.sources.exports import read_export, read_exports
from strongroom.storage.scratch import resolve_output_dir
from strongroom.vault.batch import Batch, decoded_batch
from strongroom.vault.business import build_fulfilment_bridge, build_same_as_groups
from strongroom.vault.hubs import add_referenced_keys, add_new_keys
from strongroom.vault.load import VaultLoader, register_source_systems
from strongroom.vault.store import Vault


def vault_hubs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the source system registry and the seven hubs, and return all their rows."""
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    register_source_systems(vault)
    VaultLoader(vault, HUBS).load_changes(read_change_log(spark, data_dir))
    registry = vault.registry.read().selectExpr(
        f"'{REGISTRY}' AS hub_name",
        f"{REGISTRY}_key AS hub_key",
        "source_system_id AS business_key",
        "source_system_id",
        f"{REGISTRY}_key",
        "record_source",
        "load_date",
    )
    return registry.unionByName(vault.entity_keys().drop("source_table"))


def vault_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the eight links with every key pair found in the change log."""
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    VaultLoader(vault, LINKS).load_changes(read_change_log(spark, data_dir))
    return union_all(
        vault.read(link).selectExpr(
            f"'{link.name}' AS link_name",
            f"{link.hubs[0].key} AS left_hub_key",
            f"{link.hubs[1].key} AS right_hub_key",
            f"{link.key} AS link_key",
        )
        for link in LINKS
    )


def vault_placeholder_hubs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Insert and return placeholder hub rows for keys that are referenced but never arrived."""
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    exports = read_exports(spark, data_dir, EXPORTED_EVENT_TABLES)
    with decoded_batch(
        read_change_log(spark, data_dir), HUBS, references=True
    ) as batch:
        return add_referenced_keys(vault, batch.with_exports(exports, export_time).rows)


def vault_hub_increment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    export_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Seed the hubs from the exports, then insert and return new keys from the change log."""
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    exports = read_exports(spark, data_dir, ENTITY_TABLES)
    VaultLoader(vault, HUBS).load_batch(Batch().with_exports(exports, export_time))
    return add_new_keys(vault, read_change_log(spark, data_dir))


def customer_same_as_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write same-as groups of accounts linked transitively by shared emails or phone numbers."""
    same_as_table = Vault(spark, resolve_output_dir(spark, out_dir)).derived(
        "same_as_user"
    )
    return same_as_table.replace(
        build_same_as_groups(read_export(spark, data_dir, USERS))
    ).read()


def bridge_order_fulfilment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the bridge table linking customer, order, shipment, warehouse and destination."""
    bridge_table = Vault(spark, resolve_output_dir(spark, out_dir)).derived(
        "bridge_order_fulfilment"
    )
    return bridge_table.replace(
        build_fulfilment_bridge(read_exports(spark, data_dir))
    ).read()
