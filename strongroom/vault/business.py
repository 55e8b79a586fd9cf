"""Business vault tables derived from the raw vault: a same-as link and a fulfilment bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.functions.keys import hub_key
from strongroom.functions.sql import lower_ascii
from strongroom.model.sources import (
    ORDERS,
    PICKUP_POINTS,
    SHIPMENTS,
    USER_ADDRESSES,
    USERS,
    WAREHOUSES,
)
from strongroom.operators.frames import union_all
from strongroom.operators.graphs import EDGES_PER_TASK, connected_components
from strongroom.operators.skew import join_dimension
from strongroom.sources.exports import Exports
from strongroom.storage.scratch import materialize


def build_same_as_groups(
    users: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each account with the master (oldest) account and size of its connected component.

    Accounts are never compared pairwise. Nodes are the email addresses and phone numbers shared by
    multiple accounts, and an account with both forms an edge. A placeholder phone number used by a
    million accounts is therefore a single node, and accounts sharing nothing stay out of the graph.
    """
    contacts = users.selectExpr(
        "user_external_id",
        "registration_date",
        f"concat('mail:', {lower_ascii('trim(email)')}) AS mail",
        "concat('phone:', regexp_replace(phone, '[^0-9]', '')) AS phone",
    )
    shared_contacts = materialize(
        contacts.selectExpr("explode(array(mail, phone)) AS contact")
        .filter("contact NOT IN ('mail:', 'phone:')")
        .groupBy("contact")
        .count()
        .filter("count > 1")
    )
    accounts = contacts
    for contact_column, node_column in (("mail", "a"), ("phone", "b")):
        node_lookup = shared_contacts.selectExpr(
            f"contact AS {contact_column}", f"contact AS {node_column}"
        )
        accounts = join_dimension(
            accounts, node_lookup, contact_column, counted_in=contacts
        ).drop(contact_column)
    accounts = materialize(accounts.selectExpr("*", "nvl(a, b) AS node"))

    edges = accounts.filter("a IS NOT NULL AND b IS NOT NULL")
    linked_accounts = accounts.filter("node IS NOT NULL").drop("a", "b")
    members = join_dimension(
        linked_accounts, connected_components(edges, edges_per_task), "node"
    ).selectExpr(
        "user_external_id", "registration_date", "nvl(component, node) AS component"
    )
    oldest_account_sql = "min(struct(registration_date, user_external_id))"
    groups = members.groupBy("component").agg(
        expr(f"{oldest_account_sql}.user_external_id AS master_user_id"),
        expr("count(*) AS group_size"),
    )
    singletons = accounts.filter("node IS NULL").selectExpr(
        "user_external_id", "user_external_id AS master_user_id", "1L AS group_size"
    )
    return (
        join_dimension(members, groups, "component", "inner")
        .selectExpr(*singletons.columns)
        .union(singletons)
    )


def build_fulfilment_bridge(exports: Exports) -> DataFrame:
    """Return one row per order and shipment, with the customer, origin and destination.

    An order without shipments keeps one row. Unmatched locations are null.
    """
    orders = exports[ORDERS].select("order_external_id", "user_external_id")
    shipments = exports[SHIPMENTS].selectExpr(
        "order_external_id",
        "shipment_external_id",
        "origin_warehouse_code AS warehouse_code",
        "destination_type",
        """CASE destination_type
            WHEN 'pickup_point' THEN destination_pickup_point_code
            WHEN 'address' THEN destination_address_external_id END AS destination""",
    )
    origins = exports[WAREHOUSES].selectExpr("warehouse_code", "city AS origin_city")
    destinations = union_all(
        exports[table].selectExpr(
            f"'{destination_type}' AS destination_type",
            f"{table.key[0]} AS destination",
            "city AS destination_city",
            "country AS destination_country",
        )
        for destination_type, table in (
            ("pickup_point", PICKUP_POINTS),
            ("address", USER_ADDRESSES),
        )
    )

    shipped = join_dimension(shipments, orders, "order_external_id", "inner")
    shipped = join_dimension(
        shipped, destinations, ["destination_type", "destination"], "left", shipments
    )
    shipped = join_dimension(shipped, origins, "warehouse_code", "left", shipments)
    unshipped = orders.join(
        shipments.select("order_external_id").distinct(),
        "order_external_id",
        "left_anti",
    )
    return union_all([shipped, unshipped]).selectExpr(
        f"{hub_key('order_external_id', ORDERS)} AS hub_order_key",
        f"{hub_key('user_external_id', USERS)} AS hub_user_key",
        "shipment_external_id",
        "warehouse_code",
        "origin_city",
        "destination_type",
        "destination_city",
        "destination_country",
    )
