"""Parse CDC messages into source table rows.

A message's ``kind`` is ``change``, ``delete``, ``tombstone`` or a rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strongroom.cdc.envelopes import IMAGE_MEMBER, is_selected, open_envelopes
from strongroom.functions import wire
from strongroom.functions.sql import array_per_table, per_table
from strongroom.model.sources import TABLES, SourceTable
from strongroom.operators.frames import select_evaluated_once
from strongroom.sources.change_log import LOG_COLUMNS, MESSAGE_ID_COLUMNS

IS_CHANGE = "kind = 'change'"
IS_DELETE = "kind = 'delete'"
IS_REJECTED = "kind NOT IN ('change', 'delete', 'tombstone')"

REJECTED_DDL = (
    "topic string, partition_id int, log_offset bigint, reason string, source_table string, "
    "broker_ts timestamp_ntz, message_value string"
)

# A table's key is always its first one or two columns.
_KIND = """CASE
    WHEN defect IS NOT NULL THEN defect
    WHEN source_table IS NULL THEN 'no_table'
    WHEN key_size IS NULL THEN 'unknown_table'
    WHEN fields IS NULL THEN 'no_image'
    WHEN nvl(get(fields, 0), '') = '' OR nvl(get(fields, key_size - 1), '') = '' THEN 'no_key'
    WHEN op = 'd' THEN 'delete'
    ELSE 'change' END"""
_IS_BARE = """get(sent, key_size) IS NULL
    AND forall(slice(sent, key_size + 1, width), text -> text IS NULL)"""


def _extract_scalar(text: str, json_expr: str) -> str:
    """Return SQL for the string value of JSON member ``name``, or null for an object or array.

    The parser returns objects and arrays as JSON text, which a string value could also contain.
    The JSON is reparsed with types only for these ambiguous values.
    """
    type_expr = (
        f"schema_of_variant(from_json({json_expr}, 'map<string,variant>')[name])"
    )
    return (
        f"IF(left({text}, 1) IN ('{{', '[') AND {type_expr} != 'STRING', NULL, {text})"
    )


def _with_fields(envelopes: DataFrame, tables: Sequence[SourceTable]) -> DataFrame:
    """Add ``sent`` and ``fields``: the row image's raw and cleaned values in column order."""
    names = array_per_table(tables, lambda table: table.columns)
    # Connectors write the serial id followed by the columns in order, so slice to avoid lookups.
    raw_values = f"""CASE
        WHEN is_regular OR slice(map_keys(image), 2, width) = {names}
            THEN slice(map_values(image), 2, width)
        WHEN image IS NOT NULL THEN transform({names}, name -> image[name]) END"""

    new_value = _extract_scalar("text", f"nvl(body[{IMAGE_MEMBER}], message_value)")
    old_value = _extract_scalar("parts.before[name]", "body.before")
    is_key_missing = f"op = 'u' AND nvl({new_value}, '') = '' AND array_position({names}, name) <= key_size"
    needs_cleaning = """NOT is_regular AND (parts.before IS NOT NULL
        OR contains(array_join(sent, ''), '{') OR contains(array_join(sent, ''), '['))"""
    cleaned_values = f"zip_with(sent, {names}, (text, name) -> IF({is_key_missing}, {old_value}, {new_value}))"
    return (
        envelopes.selectExpr(
            "*",
            f"{per_table(tables, lambda table: len(table.columns))} AS width",
            f"{per_table(tables, lambda table: len(table.key))} AS key_size",
        )
        .selectExpr("*", f"{raw_values} AS sent")
        .selectExpr("*", f"IF({needs_cleaning}, {cleaned_values}, sent) AS fields")
    )


def _typed_column(tables: Sequence[SourceTable], name: str) -> str:
    matching_tables = [table for table in tables if name in table.columns]
    if len({table.field(name).type for table in matching_tables}) != 1:
        raise ValueError(
            f"{name} must be a column of these tables, with one type in all of them"
        )
    if len(tables) == 1:
        index = matching_tables[0].columns.index(name)
    else:
        index = per_table(matching_tables, lambda table: table.columns.index(name))
    return f"{wire.parse_field(f'get(fields, {index})', matching_tables[0].field(name))} AS {name}"


def read_messages(
    log: DataFrame,
    tables: Sequence[SourceTable] = TABLES,
    columns: Sequence[str] = (),
    *,
    strays: bool = False,
) -> DataFrame:
    """Parse messages for ``tables`` from the subscribed topics, one row per delivery.

    If ``strays`` is set, also include messages that match no known source table.
    The following columns are added to the log's own:

    - ``kind``, ``source_table``, ``op``, ``lsn``, ``change_time`` and ``nested_time``;
    - ``business_key`` (the first key column) and ``is_bare`` (true for a key-only row image);
    - ``image`` (the row image as a string map) and ``sent`` (its raw values in column order);
    - ``fields``: ``sent`` with objects and arrays nulled, and an update's missing key values
      filled from ``before``;
    - the requested ``columns``, parsed to their types, or null if missing or unparseable.
    """
    # The lambda also excludes this projection from whole-stage code generation, which would put all
    # typed columns into one method that is too large for the JIT compiler.
    messages = _with_fields(open_envelopes(log, tables, strays), tables).selectExpr(
        "*",
        f"{_KIND} AS kind",
        "get(fields, 0) AS business_key",
        f"{_IS_BARE} AS is_bare",
        *(_typed_column(tables, name) for name in columns),
    )
    passthrough_columns = [
        *LOG_COLUMNS,
        "lsn",
        "nested_time",
        "image",
        "sent",
        "fields",
    ]
    filter_columns = [
        "kind",
        "source_table",
        "op",
        "change_time",
        "business_key",
        "is_bare",
        *columns,
    ]
    messages = select_evaluated_once(messages, passthrough_columns, filter_columns)
    return messages.filter(is_selected("source_table", tables, strays))


def rejected(messages: DataFrame) -> DataFrame:
    """Return one row per rejected message, with the reason and the raw payload for replay."""
    return (
        messages.filter(IS_REJECTED)
        .selectExpr(
            *MESSAGE_ID_COLUMNS,
            "kind AS reason",
            "IF(kind = 'malformed', NULL, source_table) AS source_table",
            "broker_ts",
            "message_value",
        )
        .distinct()
    )
