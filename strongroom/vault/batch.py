"""Input batches for vault loads: typed source table rows built from messages or exports.

*Source rows* hold columns of one source table plus ``load_date``, ``origin``, ``position`` and
``is_bare``. Messages and exports are both normalized to this schema, so they share the load logic.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.cdc.changes import POSITION
from strongroom.cdc.envelopes import is_selected
from strongroom.cdc.messages import IS_CHANGE, IS_REJECTED, read_messages, rejected
from strongroom.functions import wire
from strongroom.functions.sql import timestamp_literal, per_table, column_indexes
from strongroom.model.sources import TABLES, Field, SourceTable
from strongroom.model.vault import POSITION_TYPE, Satellite, VaultTable
from strongroom.operators.frames import union_all
from strongroom.sources.change_log import ARRIVAL_ORDER
from strongroom.sources.exports import Exports
from strongroom.storage.scratch import staged

SourceRows = Mapping[SourceTable, DataFrame]
ColumnsByTable = Mapping[SourceTable, Sequence[str]]

_CHANGE_METADATA_EXPRS = (
    "change_time AS load_date",
    "'stream' AS origin",
    POSITION,
    "is_bare",
)


@dataclass(frozen=True)
class Batch:
    """Source rows by table, plus the rejected messages if quarantining is enabled."""

    rows: SourceRows = field(default_factory=dict)
    rejected: DataFrame | None = None

    def with_exports(self, exports: Exports, snapshot_time: datetime) -> Batch:
        rows = dict(self.rows)
        for table, export in exports.items():
            export_rows = _export_to_source_rows(export, table, snapshot_time)
            rows[table] = (
                union_all([export_rows, rows[table]]) if table in rows else export_rows
            )
        return Batch(rows, self.rejected)


def _export_to_source_rows(
    export: DataFrame, table: SourceTable, snapshot_time: datetime
) -> DataFrame:
    """Convert an export to source rows. Among conflicting rows, the lowest serial ID sorts first."""
    serial_id = "0" if table.is_entity else table.serial_id
    return export.filter(
        " AND ".join(f"{name} != ''" for name in table.key)
    ).selectExpr(
        *table.columns,
        f"{timestamp_literal(snapshot_time)} AS load_date",
        "'snapshot' AS origin",
        f"CAST(struct(true, NULL, '', 0, {serial_id}) AS {POSITION_TYPE}) AS position",
        "false AS is_bare",
    )


def _get_columns_to_read(
    targets: Sequence[VaultTable], references: bool
) -> ColumnsByTable:
    required_columns = {
        table: set(table.references if references else ()) for table in TABLES
    }
    for target in targets:
        required_columns[target.table].update(target.table.key, target.source_columns)
    return {
        table: [name for name in table.columns if name in names]
        for table, names in required_columns.items()
        if names
    }


def _event_kind_sql(targets: Sequence[VaultTable]) -> str:
    """Build SQL for a message's kind, flagging events with a missing timestamp or status.

    All tables share one check per data type. One check per table would make the generated method
    too large for the JIT compiler, so every message would be staged by interpreted code.
    """
    fields_by_type: dict[str, dict[SourceTable, Field]] = {}
    for target in targets:
        for name in target.mandatory if isinstance(target, Satellite) else ():
            required_field = target.table.field(name)
            fields_by_type.setdefault(required_field.type, {})[
                target.table
            ] = required_field
    when_clauses = " ".join(map(_when_missing_sql, fields_by_type.values()))
    return f"CASE {when_clauses} ELSE kind END" if when_clauses else "kind"


def _when_missing_sql(fields: Mapping[SourceTable, Field]) -> str:
    """Build a WHEN clause for changes missing their table's field. All fields must share one type."""
    index_sql = per_table(fields, lambda table: table.columns.index(fields[table].name))
    value_sql = wire.parse_field(
        f"get(fields, {index_sql})", next(iter(fields.values()))
    )
    reason_sql = per_table(fields, lambda table: f"'no_{fields[table].name}'")
    return f"WHEN {IS_CHANGE} AND {index_sql} IS NOT NULL AND {value_sql} IS NULL THEN {reason_sql}"


def _prepare_for_staging(
    messages: DataFrame, columns: ColumnsByTable, kind_sql: str
) -> DataFrame:
    """Add each message's ``route`` and project its table's columns as ``field_0``, ``field_1``, etc.

    All tables share these positional columns, which avoids about a hundred mostly null named ones.
    An incomplete event is rejected but still routed to its table, because it identifies an entity.
    """
    index_map_args = ", ".join(
        f"'{table.name}', {column_indexes(table, columns[table])}" for table in columns
    )
    max_columns = max(map(len, columns.values()))
    return messages.selectExpr(
        "* EXCEPT (kind)",
        f"IF({IS_CHANGE}, source_table, 'rejected') AS route",
        f"{kind_sql} AS kind",
        f"try_element_at(map({index_map_args}), source_table) AS places",
    ).selectExpr(
        *ARRIVAL_ORDER,
        "route",
        "kind",
        "source_table",
        "change_time",
        "lsn",
        "is_bare",
        f"IF({IS_CHANGE}, NULL, message_value) AS message_value",
        *(f"get(fields, get(places, {i})) AS field_{i}" for i in range(max_columns)),
    )


def _read_staged_rows(
    staged_df: DataFrame, table: SourceTable, columns: Sequence[str]
) -> DataFrame:
    typed_exprs = [
        f"{wire.parse_field(f'field_{i}', table.field(name))} AS {name}"
        for i, name in enumerate(columns)
    ]
    df = staged_df.filter(f"route = '{table.name}'").selectExpr(
        *typed_exprs, *_CHANGE_METADATA_EXPRS
    )
    # The lambda keeps a satellite's typed columns out of whole-stage code generation, which would
    # put them into one method that is too large for the JIT compiler.
    return df.withColumn("origin", expr("transform(array(origin), text -> text)[0]"))


def needed_message_predicate(
    tables: Sequence[SourceTable], set_aside: bool, after: datetime | None
) -> str:
    """Build a SQL predicate matching the decoded messages to load or quarantine for ``tables``."""
    should_load = (
        f"{IS_CHANGE} AND change_time > {timestamp_literal(after)}"
        if after
        else IS_CHANGE
    )
    should_process = f"{should_load} OR {IS_REJECTED}" if set_aside else should_load
    return f"{is_selected('source_table', tables, strays=set_aside)} AND ({should_process})"


@contextmanager
def staged_batch(
    messages: DataFrame,
    targets: Sequence[VaultTable],
    *,
    set_aside: bool = False,
    references: bool = False,
    after: datetime | None = None,
) -> Iterator[Batch]:
    """Like :func:`decoded_batch`, but for messages that are already decoded."""
    columns = _get_columns_to_read(targets, references)
    filtered_df = messages.filter(
        needed_message_predicate(list(columns), set_aside, after)
    )
    routed_df = _prepare_for_staging(filtered_df, columns, _event_kind_sql(targets))
    field_columns = [name for name in routed_df.columns if name.startswith("field_")]
    with staged(routed_df, "route", plain=field_columns) as staged_df:
        rows = {
            table: _read_staged_rows(staged_df, table, names)
            for table, names in columns.items()
        }
        yield Batch(rows, rejected(staged_df) if set_aside else None)


@contextmanager
def decoded_batch(
    log: DataFrame,
    targets: Sequence[VaultTable],
    *,
    set_aside: bool = False,
    references: bool = False,
    after: datetime | None = None,
) -> Iterator[Batch]:
    """Scan and parse the log once for all targets.

    Staged changes are partitioned by table, so each target reads only its own table and columns.
    ``set_aside`` retains invalid messages for quarantine, ``references`` adds the entity reference
    columns of every table, and ``after`` drops changes at or before the given timestamp.
    """
    columns = _get_columns_to_read(targets, references)
    tables = list(columns)

    if len(targets) == 1 and not set_aside and not references:
        # Staging has no benefit with a single consumer.
        ((table, names),) = columns.items()
        changes = read_messages(log, tables, names).filter(
            needed_message_predicate(tables, set_aside, after)
        )
        yield Batch({table: changes.selectExpr(*names, *_CHANGE_METADATA_EXPRS)})
        return

    messages = read_messages(log, tables, strays=set_aside)
    with staged_batch(
        messages, targets, set_aside=set_aside, references=references, after=after
    ) as batch:
        yield batch
