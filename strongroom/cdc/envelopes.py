"""Parse CDC message envelopes: source table, operation, change time and log position.

A message is either flat (row columns alongside ``__op``, ``__source_ts_ms`` and ``__source_lsn``)
or nested (``before``, ``after``, ``op`` and ``source``). Its *image* is the row data it carries.

A flat message is *regular* if it has plain scalar values and exactly the fields of its topic's
table, in connector order. These are read by position, because map lookups by key are linear scans.

Parsing is stateless, so it works for both batch and streaming. Redeliveries are kept, since most
consumers deduplicate them at no extra cost in their own aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strongroom.functions import wire
from strongroom.functions.keys import TABLE_SYSTEM
from strongroom.functions.sql import string_literals, switch
from strongroom.model.sources import SYSTEMS, TABLES, USER_SERVICE, SourceTable
from strongroom.operators.frames import select_evaluated_once, repartition_small_input
from strongroom.sources.change_log import (
    LOG_COLUMNS,
    MESSAGE_ID_COLUMNS,
    get_topic_prefix,
)

IMAGE_MEMBER = "IF(op = 'd', 'before', 'after')"

_JSON_OBJECT_TYPE = "map<string,string>"
_NESTED_MEMBERS = ("before", "after", "source")
_NESTED_SCHEMA = f"struct<before:{_JSON_OBJECT_TYPE},after:{_JSON_OBJECT_TYPE},source:{_JSON_OBJECT_TYPE}>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_TOPIC_TABLE = "substring_index(substring_index(concat(topic, '..'), '.', 3), '.', -1)"

# The JSON parser normalizes 1.50 to 1.5, 1e3 to 1000.0 and -0 to 0. To preserve the original text,
# quote numbers outside strings before parsing the rare messages that may contain such a literal.
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=[\s,}])"
_NEXT_NUMBER_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^":]++|:(?!\s*+{_NUMBER_PATTERN}))*+:\s*+)({_NUMBER_PATTERN})'
_LOSSY_NUMBER_PATTERN = r"-0|-?\d++[.eE]"
_JSON_WITH_PRESERVED_NUMBERS = rf"""IF(
    NOT has_plain_values AND message_value RLIKE r':\s*+(?:{_LOSSY_NUMBER_PATTERN})',
    regexp_replace(message_value, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"'),
    message_value)"""

# True only if no field is an object, an array or a number that the parser could normalize.
_HAS_PLAIN_VALUES = (
    rf"NOT message_value RLIKE r':\s*+(?:[{{\[]|{_LOSSY_NUMBER_PATTERN})'"
)
_METADATA_FIELDS = ("__op", "__source_ts_ms", "__source_lsn", "__deleted")


def _layout_signature(table: SourceTable) -> str:
    """Return a SQL literal with the field count and field names of a regular message.

    The count prevents a single name containing a space from matching two fields.
    """
    names = (table.serial_id, *table.columns, *_METADATA_FIELDS)
    return string_literals(f"{len(names)} {' '.join(names)}")


def _flat_metadata_field(name: str) -> str:
    """Return SQL for the string value of a metadata field appended by the connector."""
    negative_index = _METADATA_FIELDS.index(name) - len(_METADATA_FIELDS)
    return f"IF(is_regular, try_element_at(map_values(body), {negative_index}), body.{name})"


_IS_REGULAR = f"""has_plain_values AND concat_ws(' ', STRING(size(body)), map_keys(body))
    <=> {switch("topic_table", {table.name: _layout_signature(table) for table in TABLES})}"""
_DEFECT = """CASE
    WHEN nvl(message_value, '') = '' OR size(body) = 0 THEN 'tombstone'
    WHEN body IS NULL THEN 'malformed' END"""
_OP = """CASE
    WHEN flat_op != '' THEN flat_op
    WHEN body.op != '' THEN body.op
    WHEN NOT map_contains_key(body, 'before') THEN 'c'
    WHEN map_contains_key(body, 'after') THEN 'u'
    ELSE 'd' END"""
_TABLE = """CASE
    WHEN parts.source.table != '' THEN parts.source.table
    WHEN topic_table != '' THEN topic_table END"""
_IMAGE = f"""CASE
    WHEN parts IS NULL OR NOT map_contains_key(body, {IMAGE_MEMBER}) THEN body
    WHEN op = 'd' THEN parts.before
    ELSE parts.after END"""
_NESTED_TIME = wire.parse_change_time("parts.source.ts_ms")
_FLAT_TIME = wire.parse_change_time(_flat_metadata_field("__source_ts_ms"))
_NESTED_LSN = wire.read_integer("parts.source.lsn", "bigint")
_FLAT_LSN = wire.read_integer(_flat_metadata_field("__source_lsn"), "bigint")


def is_selected(table_name: str, tables: Sequence[SourceTable], strays: bool) -> str:
    """Return a SQL predicate matching ``tables``, plus unknown tables if ``strays`` is set."""
    if not strays:
        return f"{table_name} IN ({string_literals(*(table.name for table in tables))})"
    excluded_tables = string_literals(
        *(table.name for table in TABLES if table not in tables)
    )
    return (
        f"nvl({table_name}, '') NOT IN ({excluded_tables})"
        if excluded_tables
        else "true"
    )


def _prefilter_deliveries(
    log: DataFrame, tables: Sequence[SourceTable], strays: bool
) -> DataFrame:
    """Filter subscribed topics to deliveries that may belong to ``tables``, without parsing."""
    subscribed = log.filter(log.topic.startswith(get_topic_prefix(log.sparkSession)))
    # Only source.table overrides the topic, and it may appear literally or with Unicode escapes.
    search_term = tables[0].name if len(tables) == 1 and not strays else "table"
    may_override = (
        rf"""message_value RLIKE '"{search_term}"' OR (message_value RLIKE r'\\u00')"""
    )
    candidates = subscribed.filter(
        f"{is_selected(_TOPIC_TABLE, tables, strays)} OR {may_override}"
    )
    return repartition_small_input(candidates)


def _with_body(deliveries: DataFrame) -> DataFrame:
    """Add ``body`` (null unless the payload is a single JSON object), ``parts`` and ``op``."""
    # from_json ignores trailing content. Wrapping the payload in an array with an end marker
    # verifies that it is exactly one complete object. A payload that could close the array early
    # uses its own digest as the marker, since it cannot contain that digest.
    marker = "IF(contains(message_value, ']'), md5(message_value), '')"
    wrapped_json = """concat('[', json, ',{"__end":"', marker, '"}]')"""
    is_single_object = "size(parsed) = 2 AND get(parsed, 1).__end = marker"
    is_nested = " OR ".join(
        f"map_contains_key(body, '{name}')" for name in _NESTED_MEMBERS
    )
    parts = f"IF(NOT is_regular AND ({is_nested}), from_json(json, '{_NESTED_SCHEMA}'), NULL)"
    return (
        deliveries.selectExpr("*", f"{_HAS_PLAIN_VALUES} AS has_plain_values")
        .selectExpr(
            "*", f"{_JSON_WITH_PRESERVED_NUMBERS} AS json", f"{marker} AS marker"
        )
        .selectExpr(
            "*",
            f"from_json({wrapped_json}, 'array<{_JSON_OBJECT_TYPE}>', {_STRICT_JSON_OPTIONS}) AS parsed",
        )
        .selectExpr("*", f"IF({is_single_object}, get(parsed, 0), NULL) AS body")
        .selectExpr("*", f"{_TOPIC_TABLE} AS topic_table")
        .selectExpr("*", f"{_IS_REGULAR} AS is_regular")
        .selectExpr("*", f"{_flat_metadata_field('__op')} AS flat_op")
        .selectExpr("*", f"{parts} AS parts", f"{_OP} AS op")
    )


def open_envelopes(
    log: DataFrame, tables: Sequence[SourceTable], strays: bool
) -> DataFrame:
    """Parse deliveries that may belong to ``tables`` and add their envelope fields.

    ``defect`` is tombstone, malformed or null. ``image`` maps row field names to string values.
    ``nested_time`` is the change time from ``source``, or null if it has none.
    """
    return _with_body(_prefilter_deliveries(log, tables, strays)).selectExpr(
        "*",
        f"{_DEFECT} AS defect",
        f"{_TABLE} AS source_table",
        "parts.source.db AS source_db",
        f"coalesce({_FLAT_LSN}, {_NESTED_LSN}) AS lsn",
        f"coalesce({_FLAT_TIME}, {_NESTED_TIME}, broker_ts) AS change_time",
        f"{_NESTED_TIME} AS nested_time",
        f"{_IMAGE} AS image",
    )


def read_envelopes(log: DataFrame) -> DataFrame:
    """Return all subscribed deliveries with envelope metadata, without decoding the row image."""
    envelope_columns = [
        "defect",
        "source_table",
        "source_db",
        "op",
        "change_time",
        "lsn",
    ]
    return select_evaluated_once(
        open_envelopes(log, TABLES, strays=True), LOG_COLUMNS, envelope_columns
    )


def get_message_routes(log: DataFrame) -> DataFrame:
    """Return the route and action for each distinct message that has a body and a source table.

    The source system is resolved from the message's database, then from its table, and defaults
    to the user service.
    """
    system_from_db = switch(
        "source_db", {f"{system}_db": string_literals(system) for system in SYSTEMS}
    )
    return (
        read_envelopes(log)
        .filter("defect IS NULL AND source_table IS NOT NULL")
        .selectExpr(
            *MESSAGE_ID_COLUMNS,
            "source_table",
            "op",
            "CASE op WHEN 'u' THEN 'update' WHEN 'd' THEN 'ignore' ELSE 'insert' END AS action",
            f"coalesce({system_from_db}, {TABLE_SYSTEM}, '{USER_SERVICE}') AS source_system_id",
            "change_time",
            "lsn",
            f"{TABLE_SYSTEM} IS NOT NULL AS is_captured",
        )
        .distinct()
    )
