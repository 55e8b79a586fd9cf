"""Queries over versioned rows, which store a start time (``load_date``) but no end time.

End dates are derived on read and never stored, so late-arriving versions need no updates. When
rows share a key and load date, the one that sorts first by the ``ties`` columns is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strongroom.functions.measures import EPOCH
from strongroom.functions.sql import timestamp_literal
from strongroom.operators.frames import get_first_row_per_key
from strongroom.operators.timeline import Timeline

BY_POSITION = ("position",)


def latest_struct_sql(
    columns: Sequence[str], among: str = "true", ties: Sequence[str] = BY_POSITION
) -> str:
    """Build a SQL aggregate: a struct of ``columns`` from the latest version matching ``among``."""
    sort_key = f"struct({EPOCH} - load_date AS age, {', '.join(ties)})"
    return f"min_by(struct({', '.join(columns)}), IF({among}, {sort_key}, NULL))"


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], ties: Sequence[str] = BY_POSITION
) -> DataFrame:
    """Return the latest version of each key."""
    return get_first_row_per_key(df, keys, ["load_date DESC", *ties])


def get_versions_as_of(
    df: DataFrame,
    keys: Sequence[str],
    as_of: datetime,
    ties: Sequence[str] = BY_POSITION,
) -> DataFrame:
    """Return each key's version at ``as_of``, with its ``load_end_date``, in one aggregation."""
    has_started = f"load_date <= {timestamp_literal(as_of)}"
    columns = [name for name in df.columns if name not in (*keys, *ties)]
    return (
        df.groupBy(*keys)
        .agg(
            expr(f"{latest_struct_sql(columns, has_started, ties)} AS version"),
            expr(f"min(IF({has_started}, NULL, load_date)) AS load_end_date"),
        )
        .filter("version IS NOT NULL")
        .selectExpr(*keys, "version.*", "load_end_date")
    )


def _build_timeline(
    df: DataFrame, keys: Sequence[str], ties: Sequence[str]
) -> Timeline:
    return Timeline(
        df, keys, ["load_date", *ties], distinct_on=["load_date"] if ties else []
    )


def with_end_dates(
    df: DataFrame, keys: Sequence[str], ties: Sequence[str] = BY_POSITION
) -> DataFrame:
    """Return all versions, with ``load_end_date`` set to the key's next ``load_date``."""
    return _build_timeline(df, keys, ties).neighbours(
        following={"load_end_date": "load_date"}
    )


def collapse_unchanged_versions(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    ties: Sequence[str] = BY_POSITION,
) -> DataFrame:
    """Return the versions that change ``columns``, with their end date and merged version count."""
    return _build_timeline(df, keys, ties).runs(
        columns, "load_end_date", "versions_merged"
    )
