"""Control totals over the encoded fields of all change messages, used to verify decoding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.cdc.messages import IS_CHANGE, read_messages
from strongroom.functions import wire
from strongroom.functions.sql import array_per_table, per_table, column_indexes, switch
from strongroom.model.sources import DATE, FIELD_BY_TYPE, TABLES, TIMESTAMP, Field
from strongroom.operators.frames import select_evaluated_once
from strongroom.sources.change_log import MESSAGE_ID_COLUMNS

_COLUMN_KEY = ("source_table", "column_name")


def _explode_field_values(
    log: DataFrame, predicate: Callable[[Field], bool]
) -> DataFrame:
    """Return the table, column, ``type`` and ``text`` per message and matching non-null field."""
    columns_by_table = {
        table: [f.name for f in table.fields if predicate(f)] for table in TABLES
    }
    tables = [table for table in TABLES if columns_by_table[table]]
    indexes = per_table(
        tables, lambda table: column_indexes(table, columns_by_table[table])
    )
    names = array_per_table(tables, columns_by_table.get)
    types = array_per_table(
        tables, lambda table: (table.field(c).type for c in columns_by_table[table])
    )
    explode_expr = (
        f"inline(arrays_zip({names}, {types}, texts)) AS (column_name, type, text)"
    )
    return (
        read_messages(log, tables)
        .filter(IS_CHANGE)
        .selectExpr(
            *MESSAGE_ID_COLUMNS,
            "source_table",
            f"transform({indexes}, n -> sent[n]) AS texts",
        )
        .distinct()
        .selectExpr("source_table", explode_expr)
        .filter("text IS NOT NULL")
    )


def profile_time_formats(log: DataFrame) -> DataFrame:
    """Return the value count and range for each date or timestamp column and wire format."""
    raw_values = _explode_field_values(
        log, lambda field: field.type in (DATE, TIMESTAMP)
    )
    parsers = {
        DATE: f"CAST({wire.read_date('text')} AS TIMESTAMP_NTZ)",
        TIMESTAMP: wire.read_timestamp("text"),
    }
    format_expr = (
        f"IF(value IS NULL, 'unreadable', {wire.detect_time_format('text')}) AS form"
    )
    return (
        select_evaluated_once(
            raw_values, [*_COLUMN_KEY, "text"], [f"{switch('type', parsers)} AS value"]
        )
        .groupBy(*_COLUMN_KEY, expr(format_expr))
        .agg(
            expr("count(*) AS value_count"),
            expr("min(value) AS earliest"),
            expr("max(value) AS latest"),
        )
    )


def profile_decimals(log: DataFrame) -> DataFrame:
    """Return each decimal column's valid, invalid and negative counts, exact sum and range."""
    raw_values = _explode_field_values(log, lambda field: field.is_decimal)
    parsers = {
        data_type: wire.parse_field("text", field)
        for data_type, field in FIELD_BY_TYPE.items()
        if field.is_decimal
    }
    return (
        select_evaluated_once(
            raw_values, _COLUMN_KEY, [f"{switch('type', parsers)} AS value"]
        )
        .groupBy(*_COLUMN_KEY)
        .agg(
            expr("count(value) AS readable_count"),
            expr("count_if(value IS NULL) AS unreadable_count"),
            expr("count_if(value < 0) AS negative_count"),
            expr("CAST(sum(value) AS DECIMAL(38, 8)) AS value_sum"),
            expr("CAST(min(value) AS DECIMAL(38, 8)) AS value_min"),
            expr("CAST(max(value) AS DECIMAL(38, 8)) AS value_max"),
        )
    )
