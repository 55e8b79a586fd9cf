"""Uniqueness, referential integrity, length and reconciliation checks on source table exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.functions.sql import lower_ascii
from strongroom.model.sources import (
    ORDER_ITEMS,
    ORDER_STATUS_HISTORY,
    SHIPMENT_MOVEMENTS,
    STRING,
    SourceTable,
)
from strongroom.model.vault import get_column_width
from strongroom.operators.frames import union_all
from strongroom.operators.skew import join_dimension
from strongroom.operators.timeline import Timeline
from strongroom.sources.exports import Exports

# Table -> (column that forms the vault key together with the parent ID, its alias in reports).
_VAULT_KEYS = {
    ORDER_ITEMS: ("product_sku", "product_sku"),
    ORDER_STATUS_HISTORY: ("changed_at", "event_time"),
    SHIPMENT_MOVEMENTS: ("movement_datetime", "event_time"),
}


def find_duplicate_keys(exports: Exports) -> DataFrame:
    """Return duplicate keys, flagging those whose rows have conflicting attributes."""

    def find_table_duplicates(
        table: SourceTable, key_col: str, alias: str
    ) -> DataFrame:
        # Hash the attributes to reduce shuffle size. xxhash64 skips nulls, so add null flags.
        hash_args = ", ".join(f"{c}, {c} IS NULL" for c in table.attributes)
        return (
            exports[table]
            .selectExpr("*", f"xxhash64({hash_args}) AS digest")
            .groupBy(
                expr(f"{table.key[0]} AS parent_id"), expr(f"{key_col} AS {alias}")
            )
            .agg(
                expr(f"'{table.export}' AS table_name"),
                expr(f"min({table.serial_id}) AS first_row_id"),
                expr("count(*) AS row_count"),
                expr("min(digest) != max(digest) AS conflicting"),
            )
            .filter("row_count > 1")
        )

    return union_all(
        find_table_duplicates(table, *key) for table, key in _VAULT_KEYS.items()
    ).select(
        "table_name",
        "first_row_id",
        "parent_id",
        "product_sku",
        "event_time",
        "row_count",
        "conflicting",
    )


def find_orphan_references(exports: Exports) -> DataFrame:
    """Return foreign key values with no parent row, flagging case-only mismatches."""

    def unpivot_foreign_keys(table: SourceTable) -> DataFrame:
        stack_args = ", ".join(
            f"'{c}', '{parent.name}', {c}" for c, parent in table.references.items()
        )
        return exports[table].selectExpr(
            f"'{table.export}' AS child_table",
            f"stack({len(table.references)}, {stack_args}) AS (child_column, parent, value)",
        )

    parent_keys = union_all(
        export.selectExpr(f"'{table.name}' AS parent", f"{table.key[0]} AS value")
        for table, export in exports.items()
        if table.is_entity
    )
    orphan_keys = (
        union_all(unpivot_foreign_keys(table) for table in exports if table.references)
        .filter("value IS NOT NULL")
        .groupBy("parent", "value", "child_table", "child_column")
        .agg(expr("count(*) AS row_count"))
        .join(parent_keys, ["parent", "value"], "left_anti")
    )
    lowercase_sql = f"{lower_ascii('value')} AS folded"
    lowercase_keys = parent_keys.selectExpr(
        "parent", lowercase_sql, "true AS case_only"
    ).distinct()
    return (
        orphan_keys.selectExpr("*", lowercase_sql)
        .join(lowercase_keys, ["parent", "folded"], "left")
        .selectExpr(
            "child_table",
            "child_column",
            "value AS missing_value",
            "row_count",
            "nvl(case_only, false) AS case_only",
        )
    )


def check_column_widths(exports: Exports) -> DataFrame:
    """Report the oversized value count and max length of each string column with a vault width."""

    def compute_length_stats(table: SourceTable) -> DataFrame:
        widths = {
            f.name: get_column_width(f.name) for f in table.fields if f.type == STRING
        }
        stats_sql = ", ".join(
            f"struct('{name}' AS column_name, {width} AS max_allowed, "
            f"count_if(length({name}) > {width}) AS too_long, max(length({name})) AS max_length)"
            for name, width in widths.items()
            if width
        )
        stats_df = exports[table].selectExpr(f"array({stats_sql}) AS findings")
        return stats_df.selectExpr(
            f"'{table.export}' AS table_name", "inline(findings)"
        )

    return union_all(map(compute_length_stats, exports))


def find_order_total_mismatches(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return orders with no lines, or whose total, subtotal or lines do not reconcile exactly."""
    line_totals = order_items.groupBy("order_external_id").agg(
        expr("count(*) AS line_count"),
        expr("sum(total_price) AS line_total"),
        expr("count_if(total_price != quantity * unit_price) AS bad_lines"),
    )
    expected_total = "subtotal + tax_amount + shipping_cost - discount_amount"
    return (
        orders.join(line_totals, "order_external_id", "left")
        .selectExpr(
            "order_external_id",
            f"CAST(total_amount - ({expected_total}) AS DECIMAL(38, 2)) AS total_gap",
            "CAST(subtotal - nvl(line_total, 0) AS DECIMAL(38, 2)) AS subtotal_gap",
            "nvl(line_count, 0) AS line_count",
            "nvl(bad_lines, 0) AS bad_lines",
        )
        .filter(
            "total_gap != 0 OR subtotal_gap != 0 OR bad_lines > 0 OR line_count = 0"
        )
    )


def find_status_chain_breaks(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Return history rows that break an order's sequence of status transitions.

    A row is reported if it has an old status with no prior status, if its old status differs from
    the previous row's new status, or if it is the last row and does not match the order's status.
    """
    order_key = "order_external_id"
    transition_cols = ["changed_at", "old_status", "new_status"]
    transitions = Timeline(
        history.select(order_key, "history_id", *transition_cols),
        [order_key],
        ["changed_at", "history_id"],
        distinct_on=transition_cols,
    ).neighbours(
        previous={"reached": "new_status"}, following={"next_id": "history_id"}
    )
    violations_sql = """stack(2,
        CASE WHEN old_status <=> reached THEN NULL
            WHEN reached IS NULL THEN 'bad_start' ELSE 'broken_chain' END, reached, old_status,
        IF(next_id IS NULL AND status != new_status, 'stale_end', NULL), status, new_status
    ) AS (problem, expected, found)"""
    return (
        join_dimension(
            transitions,
            orders.select(order_key, "status"),
            order_key,
            counted_in=history,
        )
        .selectExpr("history_id", order_key, violations_sql)
        .filter("problem IS NOT NULL")
        .select("history_id", "problem", order_key, "expected", "found")
    )
