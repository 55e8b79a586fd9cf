"""Streaming tables for current shipment state and order-to-shipment matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strongroom.cdc.changes import version_candidates
from strongroom.functions.measures import DELIVERED_LATE, micros_between, minutes
from strongroom.model.sources import ORDERS, SHIPMENTS
from strongroom.operators.frames import union_all
from strongroom.operators.skew import join_dimension
from strongroom.operators.versions import latest_struct_sql
from strongroom.storage.scratch import staged
from strongroom.storage.upserts import DELETED_COLUMN, UpsertTable
from strongroom.streaming.runner import run_stream

_ORDER = "order_external_id"
_SHIPMENT = "shipment_external_id"
_STATE_COLUMNS = (
    "status",
    "origin_warehouse_code",
    "estimated_delivery_date",
    "actual_delivery_date",
)
_ORDER_COLUMNS = (_ORDER, "user_external_id", "order_date")
_SHIPMENT_COLUMNS = (_ORDER, _SHIPMENT, "created_date")

_CURRENT_DDL = f"""
    shipment_external_id string, load_date timestamp_ntz, {SHIPMENTS.ddl(_STATE_COLUMNS)},
    is_late boolean"""
_MATCH_DDL = """
    order_external_id string, shipment_external_id string, match_state string,
    user_external_id string, order_date timestamp_ntz, created_date timestamp_ntz,
    wait_minutes double"""
_MATCH_STATE_SQL = """CASE
    WHEN shipment_external_id IS NULL THEN 'no_shipment'
    WHEN order_date IS NULL THEN 'no_order'
    ELSE 'matched' END"""


class CurrentShipments:
    """Maintains the current version of every shipment.

    Streaming state holds the latest version per shipment, so a late-arriving older message cannot
    overwrite it. Each batch writes only the affected shipments and does not read any table.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._folder = base_path
        self._table = UpsertTable(
            spark, f"{base_path}/current_shipments", _CURRENT_DDL, [_SHIPMENT]
        )

    def follow(self, stream: DataFrame, every: str | None = None) -> None:
        current_shipments = (
            version_candidates(stream, [SHIPMENTS], [_SHIPMENT, *_STATE_COLUMNS])
            .groupBy(_SHIPMENT)
            .agg(
                expr(f"{latest_struct_sql(['load_date', *_STATE_COLUMNS])} AS version")
            )
            .selectExpr(_SHIPMENT, "version.*")
            .selectExpr("*", f"nvl({DELIVERED_LATE}, false) AS is_late")
        )
        run_stream(
            current_shipments,
            self._table.upsert,
            self._folder,
            "current_shipments",
            every,
        )

    def read(self) -> DataFrame:
        return self._table.read()


class OrderShipmentMatches:
    """Maintains the full outer join of an order stream and a shipment stream as a table.

    Spark's stream-stream outer join requires a watermark and drops matches that arrive after it.
    Here an unmatched row is written immediately and replaced whenever its match arrives.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self._folder = base_path
        self._orders = UpsertTable(
            spark, f"{base_path}/seen_orders", ORDERS.ddl(_ORDER_COLUMNS), [_ORDER]
        )
        self._matches = UpsertTable(
            spark,
            f"{base_path}/order_shipment_matches",
            _MATCH_DDL,
            [_ORDER, _SHIPMENT],
        )

    def follow(
        self, orders: DataFrame, shipments: DataFrame, every: str | None = None
    ) -> None:
        combined_stream = union_all(
            [orders.select(*_ORDER_COLUMNS), shipments.select(*_SHIPMENT_COLUMNS)]
        )
        run_stream(
            combined_stream,
            self.write_batch,
            self._folder,
            "order_shipment_matches",
            every,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df) as staged_df:
            new_orders = self._orders.upsert(
                staged_df.filter(f"{_SHIPMENT} IS NULL").select(*_ORDER_COLUMNS),
                batch_id,
            )
            new_shipments = staged_df.filter(f"{_SHIPMENT} IS NOT NULL")
            existing_matches = self._matches.read(
                before=batch_id, matching=new_orders.select(_ORDER)
            )
            shipments = union_all(
                df.filter(f"{_SHIPMENT} IS NOT NULL").select(*_SHIPMENT_COLUMNS)
                for df in (new_shipments, existing_matches)
            )
            orders = self._orders.read(matching=staged_df.select(_ORDER).distinct())

            # An order-only row means "no shipment" and is deleted once the order has a shipment.
            shipped_orders = shipments.selectExpr(
                _ORDER, "true AS is_shipped"
            ).distinct()
            order_rows = orders.join(shipped_orders, _ORDER, "left")
            updates = union_all(
                [join_dimension(shipments, orders, _ORDER), order_rows]
            ).selectExpr(
                _ORDER,
                _SHIPMENT,
                f"{_MATCH_STATE_SQL} AS match_state",
                "user_external_id",
                "order_date",
                "created_date",
                f"{minutes(micros_between('order_date', 'created_date'))} AS wait_minutes",
                f"is_shipped IS NOT NULL AS {DELETED_COLUMN}",
            )
            self._matches.upsert(updates, batch_id)

    def read(self) -> DataFrame:
        return self._matches.read()
