"""Version history queries and the point-in-time (PIT) tables that speed them up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.cdc.changes import HAS_CONTENT
from strongroom.cdc.messages import IS_DELETE
from strongroom.functions.sql import timestamp_literal
from strongroom.operators.frames import union_all
from strongroom.operators.versions import latest_struct_sql


def build_pit_table(
    satellites: Mapping[str, DataFrame],
    key: str,
    start_date: date,
    end_date: date,
    step_days: int,
) -> DataFrame:
    """Build a PIT table with each satellite's active load date per key and midnight snapshot.

    ``satellites`` maps output column names to DataFrames with ``key`` and ``load_date``. Versions are
    first reduced to the latest per key and snapshot, so no key has more rows than there are snapshots.
    """
    num_snapshots = (end_date - start_date).days // step_days + 1
    elapsed = (
        f"(load_date - {timestamp_literal(start_date)} - INTERVAL '0.000001' SECOND)"
    )
    first_snapshot_index = f"""IF(
        load_date <= {timestamp_literal(start_date)}, 0, INT({elapsed} div INTERVAL '{step_days}' DAY) + 1)"""
    load_dates = union_all(
        df.selectExpr(
            key, f"{first_snapshot_index} AS snapshot", f"load_date AS {name}"
        )
        for name, df in satellites.items()
    )
    window_sql = f"OVER (PARTITION BY {key} ORDER BY snapshot)"
    return (
        load_dates.filter(f"snapshot < {num_snapshots}")
        .groupBy(key, "snapshot")
        .agg(*(expr(f"max({name}) AS {name}") for name in satellites))
        .selectExpr(
            key,
            f"sequence(snapshot, lead(snapshot, 1, {num_snapshots}) {window_sql} - 1) AS showings",
            *(f"max({name}) {window_sql} AS {name}" for name in satellites),
        )
        .selectExpr("*", "explode(showings) AS shown")
        .selectExpr(
            f"DATE '{start_date}' + shown * {step_days} AS snapshot_date",
            key,
            *satellites,
        )
    )


def get_bitemporal_values(
    versions: DataFrame, key: str, column: str, as_of: datetime
) -> DataFrame:
    """Return a column's value at business time ``as_of``, both as known then and as known now.

    A version applies if its source validity interval contains ``as_of``. The latest such version is
    used, so a backdated update restates history.
    """
    as_of_sql = timestamp_literal(as_of)
    known_then_column = f"{column}_known_then"
    known_now_column = f"{column}_known_now"
    return (
        versions.filter(
            f"effective_from <= {as_of_sql} AND nvl(effective_to > {as_of_sql}, true)"
        )
        .groupBy(key)
        .agg(
            expr(
                f"max_by({column}, load_date) FILTER (WHERE load_date <= {as_of_sql}) AS {known_then_column}"
            ),
            expr(f"max_by({column}, load_date) AS {known_now_column}"),
        )
        .selectExpr(
            "*", f"{known_then_column} IS DISTINCT FROM {known_now_column} AS restated"
        )
    )


def classify_merge_actions(
    before_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    """Label each row of a satellite's post-load history with the merge action applied to it."""
    existing_df = before_df.selectExpr(
        key, "load_date", "load_end_date AS old_end", "true AS was_stored"
    )
    action_sql = """CASE
        WHEN was_stored IS NULL THEN 'inserted'
        WHEN old_end <=> load_end_date THEN 'kept'
        WHEN old_end IS NULL THEN 'closed'
        ELSE 'shortened' END AS merge_action"""
    return after_df.join(existing_df, [key, "load_date"], "left").selectExpr(
        *after_df.columns, action_sql
    )


def reconcile(
    changes: DataFrame,
    export: DataFrame,
    key: str,
    columns: Sequence[str],
    log_start_time: datetime,
) -> DataFrame:
    """Return the keys whose ``columns`` differ between an export and the changes and deletes up to it.

    Rows last updated before ``log_start_time`` are not expected to appear in ``changes``.
    """
    vault_df = (
        changes.withColumnRenamed("change_time", "load_date")
        .groupBy(key)
        .agg(
            expr(
                f"{latest_struct_sql(['load_date', *columns], among=HAS_CONTENT)} AS version"
            ),
            expr(f"bool_or({IS_DELETE}) AS was_deleted"),
        )
    )
    source_df = export.selectExpr(
        key,
        f"struct({', '.join(columns)}) AS exported",
        f"updated_at >= {timestamp_literal(log_start_time)} AS is_logged",
    )
    column_diffs_sql = ", ".join(
        f"IF(version.{c} <=> exported.{c}, NULL, '{c}')" for c in columns
    )
    finding_sql = """CASE
        WHEN version IS NULL THEN IF(is_logged, 'missing_in_vault', NULL)
        WHEN exported IS NULL THEN IF(was_deleted, 'deleted_in_source', 'missing_in_source')
        WHEN differing != '' THEN 'different' END AS finding"""
    return (
        vault_df.join(source_df, key, "full")
        .selectExpr("*", f"concat_ws(',', {column_diffs_sql}) AS differing")
        .selectExpr("*", finding_sql)
        .filter("finding IS NOT NULL")
        .selectExpr(
            key,
            "finding",
            "IF(finding = 'different', differing, NULL) AS differing_columns",
            "version.load_date AS vault_load_date",
        )
    )
