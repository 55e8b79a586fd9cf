"""Schemas, keys, constraints and defaults for the twelve tables in the shop's three systems."""

from __future__ import annotations

import re
from dataclasses import dataclass

USER_SERVICE = "user_service"
ORDER_SERVICE = "order_service"
LOGISTICS_SERVICE = "logistics_service"

# The source systems and their display names.
SYSTEMS = {
    USER_SERVICE: "User Service Database",
    ORDER_SERVICE: "Order Service Database",
    LOGISTICS_SERVICE: "Logistics Service Database",
}

STRING = "string"
INT = "int"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(15,2)"

# Default expression for the load timestamp; loaders supply a column with this name.
LOAD_TIME = "load_time"

# Maps each entity key column to the table it references.
ENTITY_BY_COLUMN = {
    "user_external_id": "users",
    "delivery_address_external_id": "user_addresses",
    "destination_address_external_id": "user_addresses",
    "order_external_id": "orders",
    "product_sku": "products",
    "shipment_external_id": "shipments",
    "origin_warehouse_code": "warehouses",
    "destination_pickup_point_code": "pickup_points",
}


@dataclass(frozen=True)
class Field:
    """A column. ``default`` is a SQL expression; ``bound`` is a comparison such as ``> 0``."""

    name: str
    type: str = STRING
    required: bool = False
    default: str | None = None
    bound: str | None = None

    @property
    def is_decimal(self) -> bool:
        return self.type.startswith("decimal")

    @property
    def digits(self) -> tuple[int, int]:
        """Precision and scale of a decimal column."""
        precision, scale = (
            self.type.removeprefix("decimal(").removesuffix(")").split(",")
        )
        return int(precision), int(scale)


@dataclass(frozen=True)
class SourceTable:
    """A table in a source system.

    ``key`` is the business key and need not be unique. ``serial_id`` is the source's surrogate
    key and is excluded from ``columns``. ``rules`` are SQL check constraints; a null result passes.
    """

    name: str
    system: str
    export: str | None
    serial_id: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    rules: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def attributes(self) -> tuple[str, ...]:
        """All non-key columns."""
        return tuple(name for name in self.columns if name not in self.key)

    @property
    def required(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if field.required)

    @property
    def is_entity(self) -> bool:
        return bool(self.unique)

    @property
    def checks(self) -> tuple[str, ...]:
        """All check constraints enforced by the source: range checks and table-level rules."""
        range_checks = (
            f"{field.name} {field.bound}" for field in self.fields if field.bound
        )
        return (*range_checks, *self.rules)

    @property
    def checked_columns(self) -> tuple[str, ...]:
        tokens = set(re.findall(r"\w+", " ".join(self.checks)))
        return tuple(name for name in self.columns if name in tokens)

    @property
    def references(self) -> dict[str, SourceTable]:
        """Foreign key columns mapped to the tables they reference."""
        return {
            name: TABLES_BY_NAME[ENTITY_BY_COLUMN[name]]
            for name in self.columns
            if ENTITY_BY_COLUMN.get(name, self.name) != self.name
        }

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def ddl(self, columns: tuple[str, ...] | None = None) -> str:
        return ", ".join(
            f"{name} {self.field(name).type}" for name in columns or self.columns
        )


def _required_field(
    name: str,
    data_type: str = STRING,
    default: str | None = None,
    bound: str | None = None,
) -> Field:
    return Field(name, data_type, True, default, bound)


_VALIDITY_FIELDS = (
    _required_field("effective_from", TIMESTAMP),
    Field("effective_to", TIMESTAMP),
    _required_field("is_current", BOOLEAN, default="true"),
)
_AUDIT_FIELDS = (
    _required_field("created_at", TIMESTAMP, default=LOAD_TIME),
    _required_field("updated_at", TIMESTAMP, default=LOAD_TIME),
    _required_field("created_by"),
    _required_field("updated_by"),
)
_ADDRESS_FIELDS = (
    _required_field("country"),
    Field("region"),
    _required_field("city"),
    _required_field("street_address"),
    Field("postal_code"),
)
_STATUS_CHANGE_FIELDS = (
    Field("old_status"),
    _required_field("new_status"),
    Field("change_reason"),
    _required_field("changed_at", TIMESTAMP, default=LOAD_TIME),
    _required_field("changed_by"),
)

_CURRENCY_RULE = "length(currency) <= 3"
DESTINATION_RULE = """CASE destination_type
    WHEN 'pickup_point'
    THEN destination_pickup_point_code IS NOT NULL AND destination_address_external_id IS NULL
    WHEN 'address'
    THEN destination_pickup_point_code IS NULL AND destination_address_external_id IS NOT NULL
    ELSE true END"""

USERS = SourceTable(
    name="users",
    system=USER_SERVICE,
    export="shop_users",
    serial_id="user_id",
    key=("user_external_id",),
    unique=("user_external_id",),
    fields=(
        _required_field("user_external_id"),
        _required_field("email"),
        _required_field("first_name"),
        _required_field("last_name"),
        Field("phone"),
        Field("date_of_birth", DATE),
        _required_field("registration_date", TIMESTAMP),
        _required_field("status"),
        *_VALIDITY_FIELDS,
        *_AUDIT_FIELDS,
    ),
)

USER_ADDRESSES = SourceTable(
    name="user_addresses",
    system=USER_SERVICE,
    export="user_addresses",
    serial_id="address_id",
    key=("address_external_id",),
    unique=("address_external_id",),
    fields=(
        _required_field("address_external_id"),
        _required_field("user_external_id"),
        _required_field("address_type"),
        *_ADDRESS_FIELDS,
        Field("apartment"),
        _required_field("is_default", BOOLEAN, default="false"),
        *_VALIDITY_FIELDS,
        *_AUDIT_FIELDS,
    ),
)

USER_STATUS_HISTORY = SourceTable(
    name="user_status_history",
    system=USER_SERVICE,
    export=None,
    serial_id="history_id",
    key=("user_external_id",),
    fields=(
        _required_field("user_external_id"),
        *_STATUS_CHANGE_FIELDS,
        Field("session_id"),
        Field("ip_address"),
        Field("user_agent"),
    ),
)

ORDERS = SourceTable(
    name="orders",
    system=ORDER_SERVICE,
    export="shop_orders",
    serial_id="order_id",
    key=("order_external_id",),
    unique=("order_external_id", "order_number"),
    rules=(_CURRENCY_RULE,),
    fields=(
        _required_field("order_external_id"),
        _required_field("user_external_id"),
        _required_field("order_number"),
        _required_field("order_date", TIMESTAMP),
        _required_field("status"),
        _required_field("subtotal", MONEY),
        _required_field("tax_amount", MONEY),
        _required_field("shipping_cost", MONEY),
        _required_field("discount_amount", MONEY, default="0"),
        _required_field("total_amount", MONEY),
        _required_field("currency", default="'USD'"),
        _required_field("delivery_address_external_id"),
        _required_field("delivery_type"),
        Field("expected_delivery_date", DATE),
        Field("actual_delivery_date", DATE),
        _required_field("payment_method"),
        _required_field("payment_status"),
        *_VALIDITY_FIELDS,
        *_AUDIT_FIELDS,
    ),
)

PRODUCTS = SourceTable(
    name="products",
    system=ORDER_SERVICE,
    export="products",
    serial_id="product_id",
    key=("product_sku",),
    unique=("product_sku",),
    rules=(_CURRENCY_RULE,),
    fields=(
        _required_field("product_sku"),
        _required_field("product_name"),
        _required_field("category"),
        _required_field("brand"),
        _required_field("price", MONEY),
        _required_field("currency", default="'USD'"),
        Field("weight_grams", INT),
        Field("dimensions_length_cm", "decimal(8,2)"),
        Field("dimensions_width_cm", "decimal(8,2)"),
        Field("dimensions_height_cm", "decimal(8,2)"),
        _required_field("is_active", BOOLEAN, default="true"),
        *_VALIDITY_FIELDS,
        *_AUDIT_FIELDS,
    ),
)

ORDER_ITEMS = SourceTable(
    name="order_items",
    system=ORDER_SERVICE,
    export="order_items",
    serial_id="order_item_id",
    key=("order_external_id", "product_sku"),
    fields=(
        _required_field("order_external_id"),
        _required_field("product_sku"),
        _required_field("quantity", INT, bound="> 0"),
        _required_field("unit_price", MONEY, bound=">= 0"),
        _required_field("total_price", MONEY, bound=">= 0"),
        _required_field("product_name_snapshot"),
        _required_field("product_category_snapshot"),
        _required_field("product_brand_snapshot"),
        *_AUDIT_FIELDS,
    ),
)

ORDER_STATUS_HISTORY = SourceTable(
    name="order_status_history",
    system=ORDER_SERVICE,
    export="order_status_history",
    serial_id="history_id",
    key=("order_external_id",),
    fields=(
        _required_field("order_external_id"),
        *_STATUS_CHANGE_FIELDS,
        Field("session_id"),
        Field("ip_address"),
        Field("notes"),
    ),
)

SHIPMENTS = SourceTable(
    name="shipments",
    system=LOGISTICS_SERVICE,
    export="shipments",
    serial_id="shipment_id",
    key=("shipment_external_id",),
    unique=("shipment_external_id", "tracking_number"),
    rules=(DESTINATION_RULE,),
    fields=(
        _required_field("shipment_external_id"),
        _required_field("order_external_id"),
        _required_field("tracking_number"),
        _required_field("status"),
        Field("weight_grams", INT, bound="> 0"),
        Field("volume_cubic_cm", INT, bound="> 0"),
        _required_field("package_count", INT, default="1", bound="> 0"),
        _required_field("origin_warehouse_code"),
        _required_field("destination_type"),
        Field("destination_pickup_point_code"),
        Field("destination_address_external_id"),
        _required_field("created_date", TIMESTAMP),
        Field("dispatched_date", TIMESTAMP),
        Field("estimated_delivery_date", TIMESTAMP),
        Field("actual_delivery_date", TIMESTAMP),
        Field("delivery_notes"),
        _required_field("recipient_name"),
        Field("delivery_signature"),
        *_VALIDITY_FIELDS,
        *_AUDIT_FIELDS,
    ),
)

WAREHOUSES = SourceTable(
    name="warehouses",
    system=LOGISTICS_SERVICE,
    export="warehouses",
    serial_id="warehouse_id",
    key=("warehouse_code",),
    unique=("warehouse_code",),
    fields=(
        _required_field("warehouse_code"),
        _required_field("warehouse_name"),
        _required_field("warehouse_type"),
        *_ADDRESS_FIELDS,
        _required_field("is_active", BOOLEAN, default="true"),
        Field("max_capacity_cubic_meters", "decimal(10,2)", bound="> 0"),
        Field("operating_hours"),
        Field("contact_phone"),
        Field("manager_name"),
        *_VALIDITY_FIELDS,
        *_AUDIT_FIELDS,
    ),
)

PICKUP_POINTS = SourceTable(
    name="pickup_points",
    system=LOGISTICS_SERVICE,
    export="pickup_points",
    serial_id="pickup_point_id",
    key=("pickup_point_code",),
    unique=("pickup_point_code",),
    fields=(
        _required_field("pickup_point_code"),
        _required_field("pickup_point_name"),
        _required_field("pickup_point_type"),
        *_ADDRESS_FIELDS,
        _required_field("is_active", BOOLEAN, default="true"),
        Field("max_capacity_packages", INT, bound="> 0"),
        Field("operating_hours"),
        Field("contact_phone"),
        Field("partner_name"),
        *_VALIDITY_FIELDS,
        *_AUDIT_FIELDS,
    ),
)

SHIPMENT_MOVEMENTS = SourceTable(
    name="shipment_movements",
    system=LOGISTICS_SERVICE,
    export="shipment_movements",
    serial_id="movement_id",
    key=("shipment_external_id",),
    fields=(
        _required_field("shipment_external_id"),
        _required_field("movement_type"),
        _required_field("location_type"),
        _required_field("location_code"),
        _required_field("movement_datetime", TIMESTAMP),
        Field("operator_name"),
        Field("notes"),
        Field("latitude", "decimal(10,8)"),
        Field("longitude", "decimal(11,8)"),
        _required_field("created_at", TIMESTAMP, default=LOAD_TIME),
        _required_field("created_by"),
    ),
)

SHIPMENT_STATUS_HISTORY = SourceTable(
    name="shipment_status_history",
    system=LOGISTICS_SERVICE,
    export=None,
    serial_id="history_id",
    key=("shipment_external_id",),
    fields=(
        _required_field("shipment_external_id"),
        *_STATUS_CHANGE_FIELDS,
        Field("location_type"),
        Field("location_code"),
        Field("notes"),
        _required_field("customer_notified", BOOLEAN, default="false"),
    ),
)

TABLES = (
    USERS,
    USER_ADDRESSES,
    USER_STATUS_HISTORY,
    ORDERS,
    PRODUCTS,
    ORDER_ITEMS,
    ORDER_STATUS_HISTORY,
    SHIPMENTS,
    WAREHOUSES,
    PICKUP_POINTS,
    SHIPMENT_MOVEMENTS,
    SHIPMENT_STATUS_HISTORY,
)
TABLES_BY_NAME = {table.name: table for table in TABLES}
ENTITY_TABLES = tuple(table for table in TABLES if table.is_entity)
EXPORTED_TABLES = tuple(table for table in TABLES if table.export)
EXPORTED_EVENT_TABLES = (ORDER_STATUS_HISTORY, SHIPMENT_MOVEMENTS)
# One representative field per data type, used to build a reader for each type.
FIELD_BY_TYPE = {field.type: field for table in TABLES for field in table.fields}
