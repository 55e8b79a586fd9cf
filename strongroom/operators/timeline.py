"""Skew-aware window operations over the ordered rows of each key.

A window sends all rows of a key to one task. That is the cheapest plan, so regular keys use it.
Rows with hot keys are instead range-partitioned into consecutive *slices*, processed in two steps:

1. Each slice is processed independently. The result lacks only values from other slices.
2. The few *boundary rows* of a key's slices are grouped into one window to propagate values between
   slices, while all other rows stay in their own slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from strongroom.operators.frames import get_first_row_per_key, union_all
from strongroom.operators.skew import build_hot_key_predicate
from strongroom.session import get_shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]


def _with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def _repartition_by_slice(df: DataFrame, slice_column: str) -> DataFrame:
    """Repartition by slice id, avoiding the hash collisions and coalescing of a window shuffle."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), col(slice_column)
    )


class Timeline:
    """Window operations over each key's rows in ascending ``order``.

    Each key's rows are deduplicated on ``distinct_on``, keeping the first. After that, ``order``
    must be unique within a key. The input may be read more than once, so it should be materialized.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct_on: Sequence[str] = (),
    ):
        self._rows = df
        self._keys = keys
        self._order = order
        self._distinct_on = distinct_on

    def neighbours(
        self,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add lag (``previous``) and lead (``following``) columns, as ``{new name: column}``."""
        shifts = {
            **{
                name: (f"lag({column})", "_place = 1")
                for name, column in (previous or {}).items()
            },
            **{
                name: (f"lead({column})", "_is_last")
                for name, column in (following or {}).items()
            },
        }

        def add_lag_lead(df: DataFrame, *partition_by: str) -> DataFrame:
            window = self._over(*partition_by)
            return _with_columns(
                df, {n: f"{shift} {window}" for n, (shift, _) in shifts.items()}
            )

        def transform_slices(df: DataFrame) -> DataFrame:
            boundary_exprs = {
                name: f"IF({is_boundary}, {shift} {self._over('_meeting')}, {name})"
                for name, (shift, is_boundary) in shifts.items()
            }
            return _with_columns(
                self._mark_edges(add_lag_lead(df, "_slice")), boundary_exprs
            )

        return self._apply(add_lag_lead, transform_slices)

    def max_before(self, value: str, name: str) -> DataFrame:
        """Add the maximum non-null ``value`` over the key's preceding rows."""
        return self._running(value, name, "max", "greatest", "ASC")

    def min_after(self, value: str, name: str) -> DataFrame:
        """Add the minimum non-null ``value`` over the key's following rows."""
        return self._running(value, name, "min", "least", "DESC")

    def runs(
        self, columns: Sequence[str], end_column: str, length_column: str
    ) -> DataFrame:
        """Collapse each run of consecutive rows with equal ``columns`` into its first row.

        ``end_column`` gets the first order column of the key's next run, and ``length_column`` the
        run's row count. Every row starts as an open run of length 1, and each open run is merged
        with the equal runs that follow it.
        """
        state = f"struct({', '.join(columns)})"

        def init_runs(df: DataFrame) -> DataFrame:
            return df.selectExpr("*", f"NULL AS {end_column}", f"1L AS {length_column}")

        def merge_runs(runs: DataFrame, *partition_by: str) -> DataFrame:
            window = self._over(*partition_by)
            full_window = self._over(*partition_by, until="UNBOUNDED FOLLOWING")
            run_starts = runs.selectExpr(
                "*",
                f"lag({state}) {window} <=> {state} AND lag({end_column} IS NULL) {window} AS _is_absorbed",
                f"sum({length_column}) {self._over(*partition_by, until='1 PRECEDING')} AS _before",
                f"sum({length_column}) {full_window} AS _total",
            ).filter("NOT _is_absorbed")
            merged_length = f"nvl(lead(_before) {window}, _total) - nvl(_before, 0)"
            run_exprs = {
                length_column: f"IF({end_column} IS NULL, {merged_length}, {length_column})",
                end_column: f"coalesce({end_column}, lead({self._order[0]}) {window})",
            }
            return _with_columns(run_starts, run_exprs).drop(
                "_is_absorbed", "_before", "_total"
            )

        def transform_slices(df: DataFrame) -> DataFrame:
            # A slice's first run may merge into an earlier run, which then ends at the second run.
            return merge_runs(
                self._mark_edges(merge_runs(init_runs(df), "_slice"), leading=2),
                "_meeting",
            )

        return self._apply(lambda df: merge_runs(init_runs(df)), transform_slices)

    def _running(
        self, value: str, name: str, aggregate: str, combine: str, direction: str
    ) -> DataFrame:
        def build_running_agg(expression: str, *partition_by: str) -> str:
            window = self._over(*partition_by, direction=direction, until="1 PRECEDING")
            return f"{aggregate}({expression}) {window}"

        def transform_slices(df: DataFrame) -> DataFrame:
            per_slice = self._mark_edges(
                df.selectExpr("*", f"{build_running_agg(value, '_slice')} AS {name}")
            )
            cross_slice_expr = build_running_agg(
                f"{combine}({name}, {value})", "_meeting"
            )
            merged = _with_columns(
                per_slice, {name: f"{combine}({name}, {cross_slice_expr})"}
            )
            # Propagate the value from each slice's leading boundary row to the rest of the slice.
            propagated_expr = f"{combine}({name}, {build_running_agg(name, '_slice')})"
            return _with_columns(
                _repartition_by_slice(merged, "_slice"), {name: propagated_expr}
            )

        return self._apply(
            lambda df: df.selectExpr("*", f"{build_running_agg(value)} AS {name}"),
            transform_slices,
        )

    def _apply(
        self, transform_regular: Transform, transform_slices: Transform
    ) -> DataFrame:
        is_hot = build_hot_key_predicate(self._rows, self._keys)
        regular_rows = (
            self._rows if is_hot is None else self._rows.filter(f"NOT {is_hot}")
        )
        result = transform_regular(
            self._distinct(regular_rows.repartition(*self._keys))
        )
        if is_hot is None:
            return result
        slices = (
            self._distinct(self._rows.filter(is_hot))
            .repartitionByRange(
                get_shuffle_partitions(result.sparkSession), *self._keys, *self._order
            )
            .selectExpr("*", "spark_partition_id() AS _slice")
        )
        return result.union(
            transform_slices(_repartition_by_slice(slices, "_slice")).selectExpr(
                *result.columns
            )
        )

    def _distinct(self, df: DataFrame) -> DataFrame:
        if not self._distinct_on:
            return df
        tiebreakers = [name for name in self._order if name not in self._distinct_on]
        return get_first_row_per_key(
            df, [*self._keys, *self._distinct_on], tiebreakers or self._order
        )

    def _over(
        self, *partition_by: str, direction: str = "ASC", until: str | None = None
    ) -> str:
        partition = ", ".join([*self._keys, *partition_by])
        order = ", ".join(f"{name} {direction}" for name in self._order)
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {until}" if until else ""
        return f"OVER (PARTITION BY {partition} ORDER BY {order} {frame})"

    def _mark_edges(self, df: DataFrame, leading: int = 1) -> DataFrame:
        """Add ``_meeting``, which groups each key's boundary rows; others keep their slice id."""
        window = self._over("_slice")
        marked = (
            df.selectExpr("*", f"row_number() {window} AS _place")
            .selectExpr("*", f"lead(_slice) {window} IS NULL AS _is_last")
            .selectExpr(
                "*", f"IF(_place <= {leading} OR _is_last, -1, _slice) AS _meeting"
            )
        )
        return _repartition_by_slice(marked, "_meeting")


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    fact_id: str,
    version_time: str,
) -> DataFrame:
    """Join each fact to its key's latest version at or before the fact's timestamp.

    ``versions`` has one row per key and timestamp. Both sides are unioned into one timeline, so the
    cost scales with the sum of a key's facts and versions rather than their product.
    """
    attributes = [name for name in versions.columns if name not in (key, version_time)]
    version_events = versions.selectExpr(
        key,
        f"{version_time} AS {fact_time}",
        "false AS _is_fact",
        f"struct({', '.join([version_time, *attributes])}) AS _version",
    )
    events = union_all([facts.selectExpr("*", "true AS _is_fact"), version_events])
    timeline = Timeline(events, [key], [fact_time, "_is_fact", fact_id])
    matched = timeline.max_before("_version", "_in_force").filter("_is_fact")
    return matched.selectExpr(*facts.columns, "_in_force.*")
