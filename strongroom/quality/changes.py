"""Data quality checks of source table rules on CDC events, deduplicated by message ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.cdc.changes import version_candidates
from strongroom.cdc.messages import IS_CHANGE, read_messages
from strongroom.functions import wire
from strongroom.functions.sql import array_per_table, per_table, column_indexes
from strongroom.model.sources import (
    DESTINATION_RULE,
    FIELD_BY_TYPE,
    MONEY,
    SHIPMENTS,
    TABLES,
    SourceTable,
)
from strongroom.operators.versions import with_end_dates
from strongroom.sources.change_log import MESSAGE_ID_COLUMNS
from strongroom.storage.scratch import materialize


def _null_indexes_sql(type: str) -> str:
    """Build SQL for the indexes of required columns of the given type that parse as null."""

    def required_indexes_sql(table: SourceTable) -> str:
        return column_indexes(
            table, (field.name for field in table.required if field.type == type)
        )

    parsed_value = wire.parse_field("fields[n]", FIELD_BY_TYPE[type])
    return f"filter({per_table(TABLES, required_indexes_sql)}, n -> {parsed_value} IS NULL)"


def check_required_columns(change_log: DataFrame) -> DataFrame:
    """Count change events with missing or unparseable values, per table and required column.

    Before the shuffle, each message is reduced to the indexes of its invalid columns, which is
    almost always an empty array. Columns are exploded only for the few distinct error patterns.
    """
    column_names = array_per_table(TABLES, lambda table: table.columns)
    required_indexes = per_table(
        TABLES, lambda table: column_indexes(table, (f.name for f in table.required))
    )
    required_types = dict.fromkeys(
        field.type for table in TABLES for field in table.required
    )
    return (
        read_messages(change_log)
        .filter(IS_CHANGE)
        .selectExpr(
            "*", f"concat({', '.join(map(_null_indexes_sql, required_types))}) AS nulls"
        )
        .selectExpr("*", "filter(nulls, n -> sent[n] IS NULL) AS gaps")
        .selectExpr(*MESSAGE_ID_COLUMNS, "source_table", "nulls", "gaps")
        .distinct()
        .groupBy("source_table", "nulls", "gaps")
        .count()
        .selectExpr("*", f"explode({required_indexes}) AS place")
        .groupBy("source_table", expr(f"get({column_names}, place) AS column_name"))
        .agg(
            expr("sum(count) AS checked"),
            expr("sum(IF(array_contains(gaps, place), count, 0)) AS missing"),
            expr("sum(IF(array_contains(nulls, place), count, 0)) AS faulty"),
        )
        .selectExpr(
            "* EXCEPT (faulty)",
            "faulty - missing AS unreadable",
            "faulty = 0 AS passed",
        )
    )


def find_range_violations(change_log: DataFrame) -> DataFrame:
    """Return one row per change event and column whose value is outside its declared range."""
    bounded_fields = {
        field: table for table in TABLES for field in table.fields if field.bound
    }
    stack_args = ", ".join(f"""'{field.name}', IF(
            source_table = '{table.name}' AND NOT {field.name} {field.bound},
            CAST({field.name} AS {MONEY}),
            NULL)""" for field, table in bounded_fields.items())
    tables = [table for table in TABLES if table in bounded_fields.values()]
    return (
        read_messages(change_log, tables, [field.name for field in bounded_fields])
        .filter(IS_CHANGE)
        .selectExpr(
            "*",
            f"stack({len(bounded_fields)}, {stack_args}) AS (column_name, bad_value)",
        )
        .filter("bad_value IS NOT NULL")
        .selectExpr(
            *MESSAGE_ID_COLUMNS,
            "column_name",
            "source_table",
            "change_time",
            "bad_value",
        )
        .distinct()
    )


def find_destination_violations(change_log: DataFrame) -> DataFrame:
    """Return shipment versions whose destination columns do not match their destination type."""
    pickup_col = "destination_pickup_point_code"
    address_col = "destination_address_external_id"
    violation_sql = f"""CASE
        WHEN {DESTINATION_RULE} THEN NULL
        WHEN {pickup_col} IS NULL AND {address_col} IS NULL THEN 'neither'
        WHEN {pickup_col} IS NOT NULL AND {address_col} IS NOT NULL THEN 'both'
        ELSE 'wrong_kind' END AS problem"""
    columns = [*SHIPMENTS.key, "destination_type", pickup_col, address_col]
    checked_versions = materialize(
        version_candidates(change_log, [SHIPMENTS], columns).selectExpr(
            *SHIPMENTS.key, "load_date", "position", "destination_type", violation_sql
        )
    )
    return (
        with_end_dates(checked_versions, SHIPMENTS.key)
        .filter("problem IS NOT NULL")
        .selectExpr(
            "* EXCEPT (position, load_end_date)", "load_end_date IS NULL AS is_latest"
        )
    )
