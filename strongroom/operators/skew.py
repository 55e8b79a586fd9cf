"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from strongroom.operators.frames import estimate_size_bytes
from strongroom.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.strongroom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

_TYPICAL_ROW_BYTES = 25
_SAMPLES_PER_HOT_KEY = 200
_SALTS_PER_PARTITION = 4


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def may_have_hot_keys(df: DataFrame) -> bool:
    """Return False if the input is too small to contain a hot key, so detection can be skipped."""
    return estimate_size_bytes(df) >= _get_hot_key_threshold(df) * _TYPICAL_ROW_BYTES


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate that matches rows with hot keys, or None if no key is hot.

    A key is hot if it alone would fill half an average shuffle partition and has more rows than
    ``spark.strongroom.hotKeyRows``. This limits hot keys to fewer than twice the partition count,
    and only their hashes are collected. They are estimated from a sample of the key columns;
    sampling only affects the choice between two plans that both process every row.
    """
    if not may_have_hot_keys(df):
        return None

    threshold = _get_hot_key_threshold(df)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    hash_expr = f"xxhash64({', '.join(keys)})"
    top_counts = dict(
        df.selectExpr(f"{hash_expr} AS digest")
        .sample(fraction, seed=0)
        .rollup("digest")
        .count()
        .filter(f"count > {threshold * fraction}")
        .orderBy(desc("count"))
        .take(max_hot_keys)
    )
    total = top_counts.pop(None, 0)
    hot_hashes = [
        f"{key}L" for key, count in top_counts.items() if count * max_hot_keys > total
    ]
    return f"({hash_expr} IN ({', '.join(hot_hashes)}))" if hot_hashes else None


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    counted_in: DataFrame | None = None,
    salt_by: str = "*",
) -> DataFrame:
    """Join potentially skewed facts to a dimension with few rows per key.

    The dimension is broadcast if it is small enough. Otherwise, facts with hot keys are salted
    across all partitions by a hash of their columns, and only those keys' dimension rows are
    replicated. ``counted_in`` is a table with the same hot keys as ``facts`` but cheaper to scan.

    Hashing all columns prevents column pruning. Either select only the required fact columns, or
    set ``salt_by`` to a column that distinguishes the rows within a key.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of a hot dimension row")
    join_keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(dimension):
        return facts.join(broadcast(dimension), join_keys, how)
    is_hot = build_hot_key_predicate(
        facts if counted_in is None else counted_in, join_keys
    )
    if is_hot is None:
        return facts.join(dimension, join_keys, how)

    num_salts = f"IF({is_hot}, {_SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)}, 1)"
    salted_facts = facts.selectExpr("*", f"pmod(hash({salt_by}), {num_salts}) AS _salt")
    salted_dimension = dimension.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted_facts.join(salted_dimension, [*join_keys, "_salt"], how).drop("_salt")
