"""Reproduce the legacy row-by-row loader's output to explain post-migration differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.cdc.changes import ENTITY_KEY_COLUMNS, HAS_CONTENT, POSITION
from strongroom.cdc.messages import read_messages
from strongroom.functions import wire
from strongroom.model.sources import ENTITY_TABLES, USERS
from strongroom.operators.frames import get_first_row_per_key
from strongroom.operators.timeline import Timeline
from strongroom.operators.versions import get_latest_versions
from strongroom.sources.change_log import ARRIVAL_ORDER
from strongroom.storage.scratch import materialize

# The legacy loader decoded birth dates as days since this date instead of the Unix epoch.
LEGACY_EPOCH = "2000-01-01"


def compare_birth_date_decodings(log: DataFrame) -> DataFrame:
    """Return each user's latest raw birth date with its correct and legacy decodings."""
    raw_birth_dates = (
        read_messages(log, [USERS])
        .filter(HAS_CONTENT)
        .selectExpr(
            "business_key AS user_external_id",
            "image.date_of_birth AS raw_value",
            "change_time AS load_date",
            POSITION,
        )
    )
    days = wire.read_integer("raw_value")
    legacy_date_expr = f"""IF(
        {days} BETWEEN 1 AND 99999,
        date_add(DATE '{LEGACY_EPOCH}', {days}),
        CAST({wire.read_timestamp("raw_value")} AS DATE))"""
    return (
        get_latest_versions(raw_birth_dates, USERS.key)
        .filter("raw_value IS NOT NULL")
        .selectExpr(
            *USERS.key,
            "raw_value",
            f"{wire.read_date('raw_value')} AS date_of_birth",
            f"{legacy_date_expr} AS loader_date_of_birth",
        )
        .selectExpr(
            "*", "date_of_birth IS DISTINCT FROM loader_date_of_birth AS differs"
        )
    )


def build_legacy_intervals(log: DataFrame) -> DataFrame:
    """Build the satellite validity intervals the legacy loader produces in arrival order.

    In that loader, an update closes all open rows for its key, even newer ones, and an insert
    closes none. No sequential replay is needed: each row comes from the first delivery with its
    load date and is closed by the next update to arrive, which may be its own redelivery.
    """
    arrivals = materialize(
        read_messages(log, ENTITY_TABLES)
        .filter(HAS_CONTENT)
        .selectExpr(
            "*", "IF(op = 'u', change_time, nvl(nested_time, broker_ts)) AS load_date"
        )
        .groupBy(*ENTITY_KEY_COLUMNS, *ARRIVAL_ORDER, "op", "load_date")
        .agg(expr("count(*) AS deliveries"))
    )
    update_expr = (
        f"IF(op = 'u', struct({', '.join(ARRIVAL_ORDER)}, load_date), NULL) AS update"
    )
    timeline = Timeline(
        arrivals.selectExpr("*", update_expr), ENTITY_KEY_COLUMNS, ARRIVAL_ORDER
    )
    end_dated = timeline.min_after("update", "next_update").selectExpr(
        "*",
        "IF(op = 'u' AND deliveries > 1, load_date, next_update.load_date) AS load_end_date",
    )
    intervals = get_first_row_per_key(
        end_dated, [*ENTITY_KEY_COLUMNS, "load_date"], ARRIVAL_ORDER
    )
    return intervals.selectExpr(*ENTITY_KEY_COLUMNS, "load_date", "load_end_date", "op")


def summarize_interval_errors(intervals: DataFrame) -> DataFrame:
    """Count keys per entity table with no open row, multiple open rows or inverted intervals.

    A key with no open row is missing from a mart, and a key with several is overcounted.
    """
    return (
        intervals.groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            expr("count_if(load_end_date IS NULL) AS open_rows"),
            expr("count_if(load_end_date < load_date) AS inverted_rows"),
        )
        .groupBy("source_table")
        .agg(
            expr("count(*) AS key_count"),
            expr("count_if(open_rows = 0) AS without_open_row"),
            expr("count_if(open_rows > 1) AS with_several_open_rows"),
            expr("count_if(inverted_rows > 0) AS with_end_before_start"),
        )
    )
