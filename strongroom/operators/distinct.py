"""Exact distinct counts across a many-to-many relationship, without a join explosion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, expr, lit, struct, xxhash64

from strongroom.operators.skew import join_dimension, may_have_hot_keys
from strongroom.storage.scratch import materialize, tidy

FAN_OUT = 100


@tidy
def _count_by_class(
    groups: DataFrame, members: DataFrame, via: str, crowded: DataFrame
) -> DataFrame:
    """Return lower bounds on reachable members per group and ``class``; the largest is exact.

    A member's class is its set of hot keys (``crowded``), identified by a 128-bit hash. A group
    reaches an entire class through a hot key, and individual members through the other keys.
    """
    group_columns = [column for column in groups.columns if column != via]
    crowded = materialize(crowded)
    hot_members = join_dimension(members, crowded, via, "left_semi")
    hash_halves = (
        bit_xor(xxhash64(lit(seed), via)).alias(f"half_{seed}") for seed in range(2)
    )
    classes = materialize(
        hot_members.groupBy("member").agg(struct(*hash_halves).alias("class"))
    )

    class_sizes = (
        join_dimension(hot_members, classes, "member", "inner")
        .groupBy(via, "class")
        .count()
    )
    hot_counts = join_dimension(groups, class_sizes, via, "inner").select(
        *group_columns, "class", "count"
    )

    regular_pairs = join_dimension(
        groups, join_dimension(members, crowded, via, "left_anti"), via, "inner"
    )
    regular_members = join_dimension(
        regular_pairs.select(*group_columns, "member").distinct(), classes, "member"
    )
    return hot_counts.union(regular_members.groupBy(*group_columns, "class").count())


def count_reachable(
    groups: DataFrame, members: DataFrame, via: str, name: str, fan_out: int = FAN_OUT
) -> DataFrame:
    """Count the distinct members that share a ``via`` join key with each group.

    ``groups`` holds distinct rows of group columns and ``via``; ``members`` holds distinct pairs of
    ``via`` and a member. Groups with no matching members are omitted.

    A direct join would produce the Cartesian product of each hot key's groups and members. Instead,
    members with the same hot keys form an equivalence class, and each group sums the class sizes.
    """
    group_columns = [column for column in groups.columns if column != via]
    members = members.toDF(via, "member")
    hot_keys = members.groupBy(via).count().filter(f"count > {fan_out}").select(via)
    if not may_have_hot_keys(members) or hot_keys.isEmpty():
        joined = join_dimension(groups, members, via, "inner")
        return joined.groupBy(*group_columns).agg(
            expr(f"count(DISTINCT member) AS {name}")
        )
    return (
        _count_by_class(groups, members, via, hot_keys)
        .groupBy(*group_columns, "class")
        .agg(expr("max(count) AS members"))
        .groupBy(*group_columns)
        .agg(expr(f"sum(members) AS {name}"))
    )
