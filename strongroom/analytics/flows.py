"""Analysis of order status transitions and shipment movements between locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.functions.measures import hours, micros_between, minutes
from strongroom.model.sources import (
    ORDER_STATUS_HISTORY,
    SHIPMENT_MOVEMENTS,
    SourceTable,
)
from strongroom.operators.graphs import compute_shortest_hops
from strongroom.operators.timeline import Timeline


def _get_state_transitions(
    events: DataFrame, table: SourceTable, time_column: str, state_column: str
) -> DataFrame:
    """Return each event with the ``next_state`` for its key and the time until then in ``micros``.

    Events with the same key and timestamp are deduplicated by lowest serial id, as in the vault.
    """
    states = events.selectExpr(
        *table.key, time_column, table.serial_id, f"{state_column} AS state"
    )
    return (
        Timeline(
            states, table.key, [time_column, table.serial_id], distinct_on=[time_column]
        )
        .neighbours(following={"next_state": "state", "next_time": time_column})
        .selectExpr("*", f"{micros_between(time_column, 'next_time')} AS micros")
    )


def _get_transit_legs(movements: DataFrame) -> DataFrame:
    scans = _get_state_transitions(
        movements, SHIPMENT_MOVEMENTS, "movement_datetime", "location_code"
    )
    return scans.filter("state != next_state")


def summarize_status_durations(history: DataFrame) -> DataFrame:
    """Aggregate time in status by status and next status. Open intervals have a null duration."""
    return (
        _get_state_transitions(
            history, ORDER_STATUS_HISTORY, "changed_at", "new_status"
        )
        .groupBy(expr("state AS status"), expr("next_state AS next_status"))
        .agg(
            expr("count(*) AS stays"),
            expr(f"{minutes('sum(micros)')} / count(*) AS avg_minutes"),
            expr(f"{minutes('max(micros)')} AS max_minutes"),
        )
    )


def summarize_transit_legs(movements: DataFrame) -> DataFrame:
    """Aggregate shipment volume and transit time for each pair of consecutive scan locations."""
    return (
        _get_transit_legs(movements)
        .groupBy(expr("state AS from_location"), expr("next_state AS to_location"))
        .agg(
            expr("count(*) AS legs"),
            expr("count(DISTINCT shipment_external_id) AS shipments"),
            expr(f"{hours('sum(micros)')} / count(*) AS avg_hours"),
            expr(f"{hours('max(micros)')} AS max_hours"),
        )
    )


def compute_warehouse_reachability(
    movements: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute the minimum hops from each warehouse to each location over all shipments' legs."""
    edges = _get_transit_legs(movements).selectExpr(
        "state AS node", "next_state AS next_node"
    )
    origins = warehouses.selectExpr("warehouse_code AS origin")
    return compute_shortest_hops(origins, edges).toDF(
        "warehouse_code", "location_code", "hops"
    )
