"""Change log audit reports: duplicates, late arrivals, deletes and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.cdc.changes import (
    ENTITY_KEY_COLUMNS,
    HAS_CONTENT,
    read_changes_and_deletes,
)
from strongroom.cdc.messages import IS_CHANGE, IS_DELETE, read_messages
from strongroom.functions.keys import ENTITY_HUB_KEY
from strongroom.functions.sql import array_per_table, per_table, string_literals
from strongroom.model.sources import ENTITY_TABLES, TABLES
from strongroom.operators.timeline import Timeline
from strongroom.sources.change_log import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS
from strongroom.storage.scratch import materialize


def count_deliveries(log: DataFrame) -> DataFrame:
    """Return delivery, message and duplicate counts and the resume offset per topic partition.

    A redelivery repeats an offset. A resent message repeats a payload at a new offset. Payloads
    are compared by SHA-256 digest to avoid shuffling their full text.
    """
    return (
        log.groupBy(
            "topic", "partition_id", expr("unhex(sha2(message_value, 256)) AS digest")
        )
        .agg(
            expr("count(*) AS deliveries"),
            expr("count(DISTINCT log_offset) AS messages"),
            expr("min(log_offset) AS first_offset"),
            expr("max(log_offset) AS last_offset"),
        )
        .groupBy("topic", "partition_id")
        .agg(
            expr("sum(deliveries) AS deliveries"),
            expr("sum(messages) AS messages"),
            expr("sum(deliveries - messages) AS redeliveries"),
            expr("sum(IF(digest IS NULL, 0, messages - 1)) AS resent"),
            expr("sum(IF(digest IS NULL, messages, 0)) AS null_values"),
            expr("min(first_offset) AS first_offset"),
            expr("max(last_offset) + 1 AS next_offset"),
        )
    )


def find_late_changes(log: DataFrame) -> DataFrame:
    """Find entity changes that arrived after a newer change to the same key, with the lag in ms."""
    changes = materialize(
        read_messages(log, ENTITY_TABLES)
        .filter(IS_CHANGE)
        .selectExpr(
            *MESSAGE_ID_COLUMNS, *ENTITY_KEY_COLUMNS, "change_time", "broker_ts"
        )
    )
    return (
        Timeline(changes, ENTITY_KEY_COLUMNS, ARRIVAL_ORDER, distinct_on=ARRIVAL_ORDER)
        .max_before("change_time", "newest_seen")
        .filter("newest_seen > change_time")
        .selectExpr(
            "*", "(newest_seen - change_time) div INTERVAL '0.001' SECOND AS behind_ms"
        )
    )


def find_deleted_entities(log: DataFrame) -> DataFrame:
    """Find entities whose last event in log order is a delete and summarize their vault history."""
    return (
        read_changes_and_deletes(log, ENTITY_TABLES)
        .groupBy(*ENTITY_KEY_COLUMNS, "change_time")
        .agg(
            expr(f"max_by({IS_DELETE}, position) AS ends_deleted"),
            expr(f"bool_or({HAS_CONTENT}) AS is_version"),
        )
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            expr(f"{ENTITY_HUB_KEY} AS hub_key"),
            expr("max_by(ends_deleted, change_time) AS is_deleted"),
            expr("max(change_time) AS deleted_at"),
            expr("count_if(is_version) AS versions_kept"),
            expr("max(change_time) FILTER (WHERE is_version) AS last_load_date"),
        )
        .filter("is_deleted")
        .drop("is_deleted")
    )


def detect_schema_drift(log: DataFrame) -> DataFrame:
    """Report extra and absent fields in change events relative to the declared table schema."""
    extra_fields = """filter(
        array_except(map_keys(image), declared),
        name -> NOT startswith(name, '__') AND name != serial_id)"""
    absent_fields = "array_except(declared, map_keys(image))"
    return (
        read_messages(log)
        .filter(IS_CHANGE)
        .selectExpr(
            "*",
            f"{array_per_table(TABLES, lambda table: table.columns)} AS declared",
            f"{per_table(TABLES, lambda table: string_literals(table.serial_id))} AS serial_id",
        )
        .selectExpr(
            "*", f"explode(concat({extra_fields}, {absent_fields})) AS field_name"
        )
        .selectExpr(
            *MESSAGE_ID_COLUMNS,
            "source_table",
            "change_time",
            "field_name",
            "IF(array_contains(declared, field_name), 'absent', 'extra') AS drift",
        )
        .distinct()
        .groupBy("source_table", "field_name", "drift")
        .agg(
            expr("count(*) AS message_count"),
            expr("min(change_time) AS first_seen"),
            expr("max(change_time) AS last_seen"),
        )
    )
