"""Data Vault model: seven hubs, a source system registry, eight links and fourteen satellites."""

from __future__ import annotations

from dataclasses import dataclass

from strongroom.model import sources
from strongroom.model.sources import SourceTable

# record_source values for loaded rows, registry rows, and keys seen only as foreign keys.
LOADER_SOURCE = "dmp-service"
REGISTRY_SOURCE = "system_init"
PLACEHOLDER_SOURCE = "placeholder"

REGISTRY = "hub_source_system"

# Maximum string column widths, in characters, that downstream consumers accept.
DEFAULT_WIDTH = 255
UNLIMITED_COLUMNS = ("notes", "delivery_notes", "ip_address")
COLUMNS_BY_WIDTH = {
    3: ("currency",),
    20: ("postal_code",),
    50: (
        "status",
        "old_status",
        "new_status",
        "phone",
        "contact_phone",
        "address_type",
        "apartment",
        "delivery_type",
        "payment_method",
        "payment_status",
        "destination_type",
        "movement_type",
        "location_type",
    ),
    100: ("country", "region", "city", "warehouse_type", "pickup_point_type"),
}

_LOAD_DDL = "load_date timestamp_ntz, record_source string"
POSITION_TYPE = (
    "struct<no_lsn:boolean,lsn:bigint,topic:string,partition_id:int,log_offset:bigint>"
)
REGISTRY_DDL = f"{REGISTRY}_key string, source_system_id string, source_system_name string, {_LOAD_DDL}"


def get_column_width(column: str) -> int | None:
    """Return a string column's maximum length in characters, or None if it is unlimited."""
    if column in UNLIMITED_COLUMNS:
        return None
    return next(
        (width for width, names in COLUMNS_BY_WIDTH.items() if column in names),
        DEFAULT_WIDTH,
    )


@dataclass(frozen=True)
class Hub:
    """A hub table, with one row per business key of an entity table."""

    name: str
    table: SourceTable

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def business_key(self) -> str:
        return self.table.key[0]

    @property
    def identity(self) -> tuple[str, ...]:
        return (self.key,)

    @property
    def source_columns(self) -> tuple[str, ...]:
        return self.table.key

    @property
    def parent_names(self) -> tuple[str, ...]:
        return (REGISTRY,)

    @property
    def ddl(self) -> str:
        return (
            f"{self.key} string, {self.business_key} string, source_system_id string, "
            f"{REGISTRY}_key string, {_LOAD_DDL}"
        )


@dataclass(frozen=True)
class Link:
    """A link table, with one row per key pair ever seen in ``source_columns`` of ``table``."""

    name: str
    table: SourceTable
    hubs: tuple[Hub, Hub]

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def identity(self) -> tuple[str, ...]:
        return (self.key,)

    @property
    def source_columns(self) -> tuple[str, ...]:
        foreign_keys = {
            parent: column for column, parent in self.table.references.items()
        }
        return tuple(foreign_keys.get(hub.table, hub.business_key) for hub in self.hubs)

    @property
    def parent_names(self) -> tuple[str, ...]:
        return tuple(hub.name for hub in self.hubs)

    @property
    def ddl(self) -> str:
        left, right = self.hubs
        return f"{self.key} string, {left.key} string, {right.key} string, {_LOAD_DDL}"


@dataclass(frozen=True)
class Satellite:
    """A satellite table, which stores the attribute history of a hub or link.

    By default there is one row per version of the source row. With ``changes_only``, a version is
    included only if its attributes differ from the previous version. With ``event_time``, rows are
    events, unique by parent and that column, and have no end date.
    """

    name: str
    table: SourceTable
    parent: Hub | Link
    attributes: tuple[str, ...]
    changes_only: bool = False
    event_time: str | None = None

    @property
    def key(self) -> str:
        return self.parent.key

    @property
    def key_columns(self) -> tuple[str, ...]:
        """The key columns. Link satellites include both hub keys so readers can avoid a join."""
        hubs = self.parent.hubs if isinstance(self.parent, Link) else ()
        return (*(hub.key for hub in hubs), self.key)

    @property
    def time(self) -> str:
        return self.event_time or "load_date"

    @property
    def identity(self) -> tuple[str, ...]:
        return (self.key, self.time)

    @property
    def source_columns(self) -> tuple[str, ...]:
        return (
            (self.event_time, *self.attributes) if self.event_time else self.attributes
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns exposed to readers."""
        if self.event_time:
            time_columns = (self.event_time, "load_date")
        else:
            time_columns = ("load_date", "load_end_date")
        return (*self.key_columns, *time_columns, "record_source", *self.attributes)

    @property
    def mandatory(self) -> tuple[str, ...]:
        """The columns required for a valid event."""
        return tuple(
            c for c in self.source_columns if c in (self.event_time, "new_status")
        )

    @property
    def parent_names(self) -> tuple[str, ...]:
        return (self.parent.name,)

    @property
    def ddl(self) -> str:
        keys_ddl = ", ".join(f"{name} string" for name in self.key_columns)
        return (
            f"{keys_ddl}, {_LOAD_DDL}, {self.table.ddl(self.source_columns)}, "
            f"origin string, position {POSITION_TYPE}"
        )


VaultTable = Hub | Link | Satellite

HUB_USER = Hub("hub_user", sources.USERS)
HUB_ADDRESS = Hub("hub_address", sources.USER_ADDRESSES)
HUB_ORDER = Hub("hub_order", sources.ORDERS)
HUB_PRODUCT = Hub("hub_product", sources.PRODUCTS)
HUB_SHIPMENT = Hub("hub_shipment", sources.SHIPMENTS)
HUB_WAREHOUSE = Hub("hub_warehouse", sources.WAREHOUSES)
HUB_PICKUP_POINT = Hub("hub_pickup_point", sources.PICKUP_POINTS)
HUBS = (
    HUB_USER,
    HUB_ADDRESS,
    HUB_ORDER,
    HUB_PRODUCT,
    HUB_SHIPMENT,
    HUB_WAREHOUSE,
    HUB_PICKUP_POINT,
)

LINK_USER_ADDRESS = Link(
    "link_user_address", sources.USER_ADDRESSES, (HUB_USER, HUB_ADDRESS)
)
LINK_ORDER_USER = Link("link_order_user", sources.ORDERS, (HUB_ORDER, HUB_USER))
LINK_ORDER_ADDRESS = Link(
    "link_order_address", sources.ORDERS, (HUB_ORDER, HUB_ADDRESS)
)
LINK_ORDER_ITEM = Link("link_order_item", sources.ORDER_ITEMS, (HUB_ORDER, HUB_PRODUCT))
LINK_SHIPMENT_ORDER = Link(
    "link_shipment_order", sources.SHIPMENTS, (HUB_SHIPMENT, HUB_ORDER)
)
LINK_SHIPMENT_WAREHOUSE = Link(
    "link_shipment_warehouse", sources.SHIPMENTS, (HUB_SHIPMENT, HUB_WAREHOUSE)
)
LINK_SHIPMENT_PICKUP_POINT = Link(
    "link_shipment_pickup_point", sources.SHIPMENTS, (HUB_SHIPMENT, HUB_PICKUP_POINT)
)
LINK_SHIPMENT_ADDRESS = Link(
    "link_shipment_address", sources.SHIPMENTS, (HUB_SHIPMENT, HUB_ADDRESS)
)
LINKS = (
    LINK_USER_ADDRESS,
    LINK_ORDER_USER,
    LINK_ORDER_ADDRESS,
    LINK_ORDER_ITEM,
    LINK_SHIPMENT_ORDER,
    LINK_SHIPMENT_WAREHOUSE,
    LINK_SHIPMENT_PICKUP_POINT,
    LINK_SHIPMENT_ADDRESS,
)

_VALIDITY_COLUMNS = ("effective_from", "effective_to", "is_current")
_AMOUNT_COLUMNS = (
    "subtotal",
    "tax_amount",
    "shipping_cost",
    "discount_amount",
    "total_amount",
    "currency",
)
_PRICE_COLUMNS = ("price", "currency")


def _build_details_satellite(
    name: str, parent: Hub | Link, without: tuple[str, ...] = ()
) -> Satellite:
    """Build a satellite of the parent's attributes not stored in a link or another satellite."""
    table = parent.table
    attributes = tuple(
        c for c in table.attributes if c not in (*table.references, *without)
    )
    return Satellite(name, table, parent, attributes)


def _build_changes_only_satellite(
    name: str, hub: Hub, attributes: tuple[str, ...]
) -> Satellite:
    return Satellite(
        name, hub.table, hub, (*attributes, *_VALIDITY_COLUMNS), changes_only=True
    )


def _build_event_satellite(
    name: str,
    table: SourceTable,
    hub: Hub,
    event_time: str,
    without: tuple[str, ...] = (),
) -> Satellite:
    attributes = tuple(c for c in table.attributes if c not in (event_time, *without))
    return Satellite(name, table, hub, attributes, event_time=event_time)


SAT_USER_DETAILS = _build_details_satellite("sat_user_details", HUB_USER)
SAT_USER_ADDRESS_DETAILS = _build_details_satellite(
    "sat_user_address_details", HUB_ADDRESS
)
SAT_ORDER_DETAILS = _build_details_satellite(
    "sat_order_details", HUB_ORDER, without=_AMOUNT_COLUMNS
)
SAT_PRODUCT_DETAILS = _build_details_satellite(
    "sat_product_details", HUB_PRODUCT, without=_PRICE_COLUMNS
)
SAT_SHIPMENT_DETAILS = _build_details_satellite("sat_shipment_details", HUB_SHIPMENT)
SAT_WAREHOUSE_DETAILS = _build_details_satellite("sat_warehouse_details", HUB_WAREHOUSE)
SAT_PICKUP_POINT_DETAILS = _build_details_satellite(
    "sat_pickup_point_details", HUB_PICKUP_POINT
)
SAT_ORDER_ITEM_DETAILS = _build_details_satellite(
    "sat_order_item_details", LINK_ORDER_ITEM
)
SAT_ORDER_FINANCIAL = _build_changes_only_satellite(
    "sat_order_financial", HUB_ORDER, _AMOUNT_COLUMNS
)
SAT_PRODUCT_PRICE = _build_changes_only_satellite(
    "sat_product_price", HUB_PRODUCT, _PRICE_COLUMNS
)
SAT_USER_STATUS_HISTORY = _build_event_satellite(
    "sat_user_status_history",
    sources.USER_STATUS_HISTORY,
    HUB_USER,
    "changed_at",
    ("changed_by",),
)
SAT_ORDER_STATUS_HISTORY = _build_event_satellite(
    "sat_order_status_history", sources.ORDER_STATUS_HISTORY, HUB_ORDER, "changed_at"
)
SAT_SHIPMENT_MOVEMENT_DETAILS = _build_event_satellite(
    "sat_shipment_movement_details",
    sources.SHIPMENT_MOVEMENTS,
    HUB_SHIPMENT,
    "movement_datetime",
)
SAT_SHIPMENT_STATUS_HISTORY = _build_event_satellite(
    "sat_shipment_status_history",
    sources.SHIPMENT_STATUS_HISTORY,
    HUB_SHIPMENT,
    "changed_at",
)

ENTITY_SATELLITES = (
    SAT_USER_DETAILS,
    SAT_USER_ADDRESS_DETAILS,
    SAT_ORDER_DETAILS,
    SAT_PRODUCT_DETAILS,
    SAT_SHIPMENT_DETAILS,
    SAT_WAREHOUSE_DETAILS,
    SAT_PICKUP_POINT_DETAILS,
)
SATELLITES = (
    *ENTITY_SATELLITES,
    SAT_ORDER_ITEM_DETAILS,
    SAT_ORDER_FINANCIAL,
    SAT_PRODUCT_PRICE,
    SAT_USER_STATUS_HISTORY,
    SAT_ORDER_STATUS_HISTORY,
    SAT_SHIPMENT_MOVEMENT_DETAILS,
    SAT_SHIPMENT_STATUS_HISTORY,
)
CHANGES_ONLY_SATELLITES = tuple(
    satellite for satellite in SATELLITES if satellite.changes_only
)

ENTITY_VAULT_TABLES = (*ENTITY_SATELLITES, *HUBS)
ALL_VAULT_TABLES = (*SATELLITES, *LINKS, *HUBS)
