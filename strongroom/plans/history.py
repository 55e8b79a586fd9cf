"""Jobs that maintain version histories and run current-state and point-in-time queries.

When ``stored_dir`` is set, a job reads the versions already loaded into the warehouse in that
directory instead of reading the change log.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strongroom.cdc.changes import (
    CandidateReader,
    read_changes_and_deletes,
    version_candidates,
    get_entity_versions,
)
from strongroom.cdc.legacy import summarize_interval_errors, build_legacy_intervals
from strongroom.functions.sql import timestamp_literal
from strongroom.model.sources import ORDER_ITEMS, ORDERS, USERS
from strongroom.model.vault import HUB_ORDER, SAT_ORDER_DETAILS
from strongroom.plans.calendar import EXPORT_TIME, LOG_START, YEAR_END_CLOSE
from strongroom.sources.change_log import read_change_log, split_by_arrival
from strongroom.sources.exports import read_export
from strongroom.storage.scratch import resolve_output_dir
from strongroom.vault import states
from strongroom.vault.history import (
    get_bitemporal_values,
    classify_merge_actions,
    reconcile,
)
from strongroom.vault.load import VaultLoader
from strongroom.vault.recall import stored_candidates
from strongroom.vault.store import Vault

_RECONCILED_COLUMNS = (
    "user_external_id",
    "order_date",
    "status",
    "total_amount",
    "payment_status",
)


def _get_candidate_reader(
    spark: SparkSession, data_dir: str, stored_dir: str | None
) -> CandidateReader:
    if stored_dir:
        return partial(stored_candidates, Vault(spark, stored_dir.rstrip("/")))
    return partial(version_candidates, read_change_log(spark, data_dir))


def history_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_from: datetime = YEAR_END_CLOSE,
) -> DataFrame:
    """Merge messages from ``batch_from`` onward into the order satellite built from earlier ones.

    Returns the satellite with each row's merge action. Stored attributes are never overwritten.
    """
    vault = Vault(spark, resolve_output_dir(spark, out_dir))
    loader = VaultLoader(vault, [SAT_ORDER_DETAILS], keep_stored=True)
    initial_df, incremental_df = split_by_arrival(
        read_change_log(spark, data_dir), batch_from
    )
    if not vault.table(SAT_ORDER_DETAILS).exists():
        loader.load_changes(initial_df)
    # Spark lists the files when the DataFrame is created, so this remains a pre-merge snapshot.
    before_df = vault.read(SAT_ORDER_DETAILS)
    loader.load_changes(incremental_df)
    after_df = vault.read(SAT_ORDER_DETAILS).select(
        HUB_ORDER.key, "load_date", "load_end_date", "status", "payment_status"
    )
    return classify_merge_actions(before_df, after_df, HUB_ORDER.key)


def history_legacy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy close-then-insert loader's validity intervals, including its errors."""
    return build_legacy_intervals(read_change_log(spark, data_dir))


def history_legacy_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys the legacy loader leaves with zero or multiple open rows or inverted intervals."""
    return summarize_interval_errors(
        build_legacy_intervals(read_change_log(spark, data_dir))
    )


def history_drop_unchanged_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stored_dir: str | None = None,
) -> DataFrame:
    """Write a compacted product satellite, merging versions whose description is unchanged."""
    compacted_table = Vault(spark, resolve_output_dir(spark, out_dir)).derived(
        "sat_product_description"
    )
    history = states.build_product_description_history(
        _get_candidate_reader(spark, data_dir, stored_dir)
    )
    return compacted_table.replace(history).read()


def link_warehouse_effectivity(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return the effectivity interval of each shipment-to-warehouse assignment."""
    return states.build_warehouse_effectivity(
        _get_candidate_reader(spark, data_dir, stored_dir)
    )


def vault_reconcile_orders(
    spark: SparkSession,
    data_dir: str,
    export_time: datetime = EXPORT_TIME,
    log_start: datetime = LOG_START,
) -> DataFrame:
    """Reconcile the change log's order state as of ``export_time`` against the orders export."""
    change_log = read_change_log(spark, data_dir)
    changes = read_changes_and_deletes(
        change_log, [ORDERS], [*ORDERS.key, *_RECONCILED_COLUMNS]
    )
    pre_export_changes = changes.filter(
        f"change_time < {timestamp_literal(export_time)}"
    )
    export_df = read_export(spark, data_dir, ORDERS)
    return reconcile(
        pre_export_changes,
        export_df,
        "order_external_id",
        _RECONCILED_COLUMNS,
        log_start,
    )


def vault_current_orders(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return the current version of each order with its current customer and address details."""
    return states.get_current_orders(_get_candidate_reader(spark, data_dir, stored_dir))


def vault_shipments_as_of(
    spark: SparkSession,
    data_dir: str,
    at: datetime = YEAR_END_CLOSE,
    stored_dir: str | None = None,
) -> DataFrame:
    """Return each shipment and its warehouse name as of the given timestamp."""
    return states.get_shipments_as_of(
        _get_candidate_reader(spark, data_dir, stored_dir), at
    )


def order_items_price_as_of(
    spark: SparkSession, data_dir: str, stored_dir: str | None = None
) -> DataFrame:
    """Return each order item with the list price in effect when it was created."""
    order_items = read_export(spark, data_dir, ORDER_ITEMS)
    return states.get_list_prices_at_sale(
        order_items, _get_candidate_reader(spark, data_dir, stored_dir)
    )


def vault_pit_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_snapshot: date = date(2024, 12, 2),
    last_snapshot: date = date(2025, 1, 27),
    step_days: int = 7,
    stored_dir: str | None = None,
) -> DataFrame:
    """Write a point-in-time (PIT) table over the two order satellites, weekly by default."""
    candidate_reader = _get_candidate_reader(spark, data_dir, stored_dir)
    snapshots = states.build_order_pit_table(
        candidate_reader, first_snapshot, last_snapshot, step_days
    )
    pit_table = Vault(spark, resolve_output_dir(spark, out_dir)).derived("pit_order")
    return pit_table.replace(snapshots).read()


def users_bitemporal_status(
    spark: SparkSession,
    data_dir: str,
    at: datetime = datetime(2024, 12, 20),
    stored_dir: str | None = None,
) -> DataFrame:
    """Return each user's status at the given timestamp, both as known then and as known now."""
    columns = ["status", "effective_from", "effective_to"]
    history = get_entity_versions(
        _get_candidate_reader(spark, data_dir, stored_dir), USERS, columns
    )
    return get_bitemporal_values(history, "user_external_id", "status", at)
