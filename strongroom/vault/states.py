"""Current, point-in-time and historical views of orders, shipments and products.

Each query requests only the tables and columns it needs. ``read_candidates`` supplies candidate
versions from either the change log or a stored warehouse.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from strongroom.cdc.changes import (
    ENTITY_KEY_COLUMNS,
    CandidateReader,
    get_entity_versions,
)
from strongroom.functions.keys import hub_key
from strongroom.model.sources import (
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    USER_ADDRESSES,
    USERS,
    WAREHOUSES,
    SourceTable,
)
from strongroom.model.vault import SAT_ORDER_FINANCIAL
from strongroom.operators.skew import join_dimension
from strongroom.operators.timeline import as_of_join
from strongroom.operators.versions import (
    get_versions_as_of,
    get_latest_versions,
    collapse_unchanged_versions,
)
from strongroom.storage.scratch import materialize
from strongroom.vault.history import build_pit_table

_USER_KEY = "user_external_id"
_ADDRESS_KEY = "delivery_address_external_id"
_ORIGIN_WAREHOUSE_KEY = "origin_warehouse_code"
_PRODUCT_DESCRIPTION_COLUMNS = (
    "product_name",
    "category",
    "brand",
    "weight_grams",
    "dimensions_length_cm",
    "dimensions_width_cm",
    "dimensions_height_cm",
    "is_active",
)


def _select_entity_rows(
    entities: DataFrame, table: SourceTable, key: str, *columns: str
) -> DataFrame:
    entity_df = entities.filter(f"source_table = '{table.name}'")
    return entity_df.selectExpr(f"business_key AS {key}", *columns)


def get_current_orders(read_candidates: CandidateReader) -> DataFrame:
    """Return each order's current version, joined to its current customer and delivery address."""
    order_columns = ["order_date", "status", "total_amount", _USER_KEY]
    columns = [*order_columns, _ADDRESS_KEY, "email", "country", "city"]
    candidates = read_candidates([ORDERS, USERS, USER_ADDRESSES], columns)
    latest_versions = materialize(get_latest_versions(candidates, ENTITY_KEY_COLUMNS))

    orders = _select_entity_rows(
        latest_versions,
        ORDERS,
        "order_external_id",
        "load_date",
        *order_columns,
        _ADDRESS_KEY,
    )
    users = _select_entity_rows(
        latest_versions,
        USERS,
        _USER_KEY,
        "email AS user_email",
        "status AS user_status",
    )
    addresses = _select_entity_rows(
        latest_versions, USER_ADDRESSES, _ADDRESS_KEY, "country", "city"
    )
    joined_df = join_dimension(
        join_dimension(orders, users, _USER_KEY),
        addresses,
        _ADDRESS_KEY,
        counted_in=orders,
    )
    return joined_df.selectExpr(
        "order_external_id",
        "load_date",
        *order_columns,
        "user_email",
        "user_status",
        *addresses.columns,
    )


def get_shipments_as_of(read_candidates: CandidateReader, as_of: datetime) -> DataFrame:
    """Return each shipment's version and origin warehouse name as of a timestamp."""
    date_columns = ["dispatched_date", "estimated_delivery_date"]
    columns = ["status", _ORIGIN_WAREHOUSE_KEY, "warehouse_name", *date_columns]
    candidates = read_candidates([SHIPMENTS, WAREHOUSES], columns)
    as_of_versions = materialize(
        get_versions_as_of(candidates, ENTITY_KEY_COLUMNS, as_of)
    )

    validity_columns = ["load_date", "load_end_date"]
    shipments = _select_entity_rows(
        as_of_versions,
        SHIPMENTS,
        *SHIPMENTS.key,
        *validity_columns,
        "status",
        _ORIGIN_WAREHOUSE_KEY,
        *date_columns,
    )
    warehouses = _select_entity_rows(
        as_of_versions, WAREHOUSES, _ORIGIN_WAREHOUSE_KEY, "warehouse_name"
    )
    return join_dimension(shipments, warehouses, _ORIGIN_WAREHOUSE_KEY).selectExpr(
        *SHIPMENTS.key, *validity_columns, *columns
    )


def build_product_description_history(read_candidates: CandidateReader) -> DataFrame:
    """Collapse consecutive product versions with the same description, ignoring price changes."""
    product_versions = materialize(
        read_candidates([PRODUCTS], _PRODUCT_DESCRIPTION_COLUMNS)
    )
    return collapse_unchanged_versions(
        product_versions, ["business_key"], _PRODUCT_DESCRIPTION_COLUMNS
    ).selectExpr(
        f"{hub_key('business_key', PRODUCTS)} AS hub_product_key",
        "load_date",
        "load_end_date",
        *_PRODUCT_DESCRIPTION_COLUMNS,
        "versions_merged",
    )


def build_warehouse_effectivity(read_candidates: CandidateReader) -> DataFrame:
    """Collapse consecutive shipment versions with the same warehouse, skipping those without one."""
    assignments = materialize(
        get_entity_versions(read_candidates, SHIPMENTS, [_ORIGIN_WAREHOUSE_KEY]).filter(
            f"{_ORIGIN_WAREHOUSE_KEY} != ''"
        )
    )
    return collapse_unchanged_versions(
        assignments, SHIPMENTS.key, [_ORIGIN_WAREHOUSE_KEY], ties=()
    ).selectExpr(
        f"{hub_key('shipment_external_id', SHIPMENTS)} AS hub_shipment_key",
        "load_date AS valid_from",
        "load_end_date AS valid_to",
        f"{hub_key(_ORIGIN_WAREHOUSE_KEY, WAREHOUSES)} AS hub_warehouse_key",
        f"{_ORIGIN_WAREHOUSE_KEY} AS warehouse_code",
    )


def get_list_prices_at_sale(
    order_items: DataFrame, read_candidates: CandidateReader
) -> DataFrame:
    """Return each order item's list price at creation and the unit price's difference from it."""
    prices = get_entity_versions(read_candidates, PRODUCTS, ["price"])
    priced_items = as_of_join(
        order_items.select("order_item_id", "product_sku", "unit_price", "created_at"),
        materialize(prices.toDF("product_sku", "price_load_date", "list_price")),
        key="product_sku",
        fact_time="created_at",
        fact_id="order_item_id",
        version_time="price_load_date",
    )
    return priced_items.selectExpr(
        "* EXCEPT (created_at)", "unit_price - list_price AS price_gap"
    )


def build_order_pit_table(
    read_candidates: CandidateReader, start_date: date, end_date: date, step_days: int
) -> DataFrame:
    """Build the point-in-time table for the order details and financial satellites."""
    financial_columns = SAT_ORDER_FINANCIAL.attributes
    details = materialize(read_candidates([ORDERS], financial_columns))
    satellites = {
        "details_load_date": details,
        "financial_load_date": collapse_unchanged_versions(
            details, ["business_key"], financial_columns
        ),
    }
    return build_pit_table(
        satellites, "business_key", start_date, end_date, step_days
    ).selectExpr(
        "snapshot_date",
        f"{hub_key('business_key', ORDERS)} AS hub_order_key",
        *satellites,
    )
