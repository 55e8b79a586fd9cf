"""Validate CSV records against their source table's schema and constraints.

Each record is a row of ``file_name`` (``<source table>/<batch>.csv``), ``record_no`` (0 for the
header) and ``record_text``, so validation is parallelized by record regardless of file size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.functions.csv_text import parse_field, split_record
from strongroom.functions.sql import array_per_table, per_table, switch
from strongroom.model.sources import LOAD_TIME, STRING, Field, SourceTable
from strongroom.operators.frames import (
    select_evaluated_once,
    get_first_row_per_key,
    repartition_small_input,
    union_all,
)

RECORD_ID = ("file_name", "record_no")
FOLDER = "substring_index(file_name, '/', 1)"
IS_VALID = "reason IS NULL AND record_no != 0"


def _per_field(tables: Sequence[SourceTable], get_label: Callable[[Field], str]) -> str:
    """Return SQL for an array with a single-word label for each field of the record's table."""
    return array_per_table(tables, lambda table: map(get_label, table.fields))


def _typed_value(table: SourceTable, name: str) -> str:
    return f"try_cast(get(fields, {table.columns.index(name)}) AS {table.field(name).type})"


def _with_defaults(
    parsed: DataFrame, tables: Sequence[SourceTable], load_time: datetime
) -> DataFrame:
    def render_default(field: Field) -> str:
        value = (
            f"'{load_time.isoformat(sep=' ')}'"
            if field.default == LOAD_TIME
            else field.default
        )
        return f"CAST({value or 'NULL'} AS STRING)"

    defaults = per_table(
        tables, lambda table: f"array({', '.join(map(render_default, table.fields))})"
    )
    filled = f"zip_with(fields, {defaults}, (text, fallback) -> nvl(text, fallback))"
    return parsed.withColumn("fields", expr(filled))


def _first_type_error_position(tables: Sequence[SourceTable]) -> str:
    """Return SQL for the 1-based position of the first field with a type error, or 0 if none."""
    is_unparseable = {
        field.type: f"{parse_field('text', field)} IS NULL"
        for table in tables
        for field in table.fields
    }
    type_error_flags = f"""zip_with(
        fields,
        {_per_field(tables, lambda field: field.type)},
        (text, type) -> type != '{STRING}' AND text IS NOT NULL
            AND {switch("type", is_unparseable)})"""
    return f"array_position({type_error_flags}, true)"


def _first_missing_position(tables: Sequence[SourceTable]) -> str:
    """Return SQL for the 1-based position of the first null required field, or 0 if none."""
    nullability = _per_field(
        tables, lambda field: "required" if field.required else "optional"
    )
    missing_flags = f"zip_with(fields, {nullability}, (text, need) -> text IS NULL AND need = 'required')"
    return f"array_position({missing_flags}, true)"


def _check_constraint_columns(tables: Sequence[SourceTable]) -> list[str]:
    """Return select expressions for the typed columns used by each table's check constraints."""
    cases_by_column: dict[str, dict[str, str]] = {}
    for table in tables:
        for name in table.checked_columns:
            cases_by_column.setdefault(name, {})[table.name] = _typed_value(table, name)
    return [
        f"{switch('source_table', cases)} AS {name}"
        for name, cases in cases_by_column.items()
    ]


def _passes_checks(table: SourceTable) -> str:
    return " AND ".join(f"({check})" for check in table.checks) or "true"


def validate_records(
    records: DataFrame, tables: Sequence[SourceTable], load_time: datetime | None = None
) -> DataFrame:
    """Split each record into ``fields`` and set ``reason`` to its first row-level failure.

    Reasons are checked in order: unknown_table, shape, type, required and check. For type and
    required, ``column_name`` is the first failing column. If ``load_time`` is set, null fields get
    their column defaults before validation. Header rows are kept, unparsed and with a null reason.
    """
    parsed = (
        repartition_small_input(records)
        .selectExpr("*", f"{FOLDER} AS source_table")
        .selectExpr(
            "*", f"IF(record_no = 0, NULL, {split_record('record_text')}) AS fields"
        )
        .selectExpr("*", f"{_per_field(tables, lambda field: field.name)} AS names")
        .selectExpr("*", "array_size(fields) = array_size(names) AS has_shape")
    )
    if load_time:
        parsed = _with_defaults(parsed, tables, load_time)
    checked = parsed.selectExpr(
        "*",
        f"{_first_type_error_position(tables)} AS mistyped",
        f"{_first_missing_position(tables)} AS missing",
        *_check_constraint_columns(tables),
    )
    reason = f"""CASE
        WHEN record_no = 0 THEN NULL
        WHEN names IS NULL THEN 'unknown_table'
        WHEN has_shape IS NOT TRUE THEN 'shape'
        WHEN mistyped > 0 THEN 'type'
        WHEN missing > 0 THEN 'required'
        WHEN NOT {per_table(tables, _passes_checks)} THEN 'check' END AS reason"""
    failing_column = "get(names, INT(IF(mistyped > 0, mistyped, missing)) - 1)"
    result_exprs = [
        "IF(names IS NULL, 'unknown', source_table) AS source_table",
        "fields",
        reason,
        f"IF(has_shape, {failing_column}, NULL) AS column_name",
    ]
    return select_evaluated_once(checked, records.columns, result_exprs)


def _unique_key_values(table: SourceTable, get_value: Callable[[str], str]) -> str:
    """Return SQL for an array of structs with each unique column's index, name and value."""
    structs = (
        f"struct({table.columns.index(name)} AS place, '{name}' AS name, {get_value(name)} AS value)"
        for name in table.unique
    )
    return f"array({', '.join(structs)})"


def find_duplicates(
    validated: DataFrame,
    entities: Sequence[SourceTable],
    existing: Mapping[SourceTable, DataFrame],
) -> DataFrame:
    """Find otherwise valid records that violate a unique constraint.

    ``repeats`` names the first violating column. For each value, an existing row takes precedence,
    then the first record in file order. Duplicates are found by joining on record id rather than
    value, so a heavily repeated value does not skew the join.
    """
    keys_expr = per_table(
        entities,
        lambda table: _unique_key_values(table, lambda name: _typed_value(table, name)),
    )
    new_keys = validated.filter(IS_VALID).selectExpr(
        *RECORD_ID, "source_table", f"inline({keys_expr})", "true AS is_new"
    )
    existing_keys = [
        df.selectExpr(
            *RECORD_ID,
            f"'{table.name}' AS source_table",
            f"inline({_unique_key_values(table, lambda name: name)})",
            "false AS is_new",
        )
        for table, df in existing.items()
    ]
    first_occurrences = get_first_row_per_key(
        union_all([new_keys, *existing_keys]),
        ["source_table", "place", "value"],
        ["is_new", *RECORD_ID],
    )
    return (
        new_keys.join(first_occurrences, [*RECORD_ID, "place"], "left_anti")
        .groupBy(*RECORD_ID)
        .agg(expr("min_by(name, place) AS repeats"))
    )


def get_typed_rows(validated: DataFrame, table: SourceTable) -> DataFrame:
    """Return a table's valid records as ``file_name``, ``record_no`` and its typed columns."""
    valid_records = validated.filter(f"source_table = '{table.name}' AND {IS_VALID}")
    return valid_records.selectExpr(
        *RECORD_ID, *(f"{_typed_value(table, c)} AS {c}" for c in table.columns)
    )
