"""Test the skew-resistant operators against plain Python reference implementations."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path
from random import Random

import pytest

from strongroom.model.sources import ORDER_ITEMS
from strongroom.operators import distinct
from strongroom.operators.frames import repartition_small_input
from strongroom.operators.graphs import connected_components, compute_shortest_hops
from strongroom.operators.numbering import add_global_row_number
from strongroom.operators.skew import build_hot_key_predicate, join_dimension
from strongroom.operators.timeline import Timeline, as_of_join
from strongroom.sources.exports import read_export
from tests.compare import assert_rows_equal


@pytest.fixture(params=["spark", "strained"])
def session(request):
    """Run once with one window partition per key, and once with hot keys split across several."""
    return request.getfixturevalue(request.param)


def make_histories() -> dict[str, list[int | None]]:
    """Return a time series per key. The three long series change often, rarely and never."""
    rng = Random(0)
    values = [1, 2, None]
    return {
        "restless": rng.choices(values, k=150),
        "steady": [
            v for v in rng.choices(values, k=8) for _ in range(rng.randint(1, 40))
        ],
        "constant": [1] * 150,
        **{f"short-{n}": rng.choices(values, k=1 + n % 3) for n in range(20)},
    }


def make_timeline(session, histories=None) -> Timeline:
    rows = [
        (key, t, 0, v)
        for key, vs in (histories or make_histories()).items()
        for t, v in enumerate(vs)
    ]
    duplicates = [(key, time, 1, 99) for key, time, _, _ in rows[::4]]
    df = session.createDataFrame(
        duplicates + rows, "key string, time int, rank int, value int"
    )
    return Timeline(df, ["key"], ["time", "rank"], distinct_on=["time"])


def largest_task_share(df) -> float:
    sizes = Counter(row[0] for row in df.selectExpr("spark_partition_id()").collect())
    return max(sizes.values()) / sizes.total()


def test_hot_key_predicate_matches_only_skewed_keys(spark, strained):
    rows = [(key,) for key, values in make_histories().items() for _ in values]
    assert (
        build_hot_key_predicate(spark.createDataFrame(rows, "key string"), ["key"])
        is None
    )
    keys = strained.createDataFrame(rows, "key string")
    hot_keys = keys.filter(build_hot_key_predicate(keys, ["key"])).distinct()
    assert_rows_equal(hot_keys, [("restless",), ("steady",), ("constant",)])


def test_neighbours_returns_lag_and_lead_values(session):
    actual = make_timeline(session).neighbours({"last": "value"}, {"next": "value"})
    expected = [
        (key, time, *neighbours)
        for key, values in make_histories().items()
        for time, neighbours in enumerate(zip([None, *values], [*values[1:], None]))
    ]
    assert_rows_equal(actual.select("key", "time", "last", "next"), expected)


def test_running_max_and_min_exclude_current_row(session):
    rng = Random(1)
    sparse_histories = {
        key: [rng.randrange(90) if rng.random() < 0.1 else None for _ in values]
        for key, values in make_histories().items()
    }

    def compute_expected(agg, window):
        return [
            (
                key,
                time,
                agg((v for v in values[window(time)] if v is not None), default=None),
            )
            for key, values in sparse_histories.items()
            for time in range(len(values))
        ]

    timeline = make_timeline(session, sparse_histories)
    columns = ("key", "time", "found")
    max_before = timeline.max_before("value", "found").select(*columns)
    assert_rows_equal(max_before, compute_expected(max, lambda time: slice(time)))
    min_after = timeline.min_after("value", "found").select(*columns)
    assert_rows_equal(
        min_after, compute_expected(min, lambda time: slice(time + 1, None))
    )


@pytest.mark.parametrize(
    "of", [make_histories(), {"flickering": [n % 2 for n in range(200)]}]
)
def test_runs_collapses_consecutive_equal_values(session, of):
    expected = []
    for key, values in of.items():
        start = 0
        for value, run in groupby(values):
            end = start + len(list(run))
            expected.append(
                (key, start, value, end if end < len(values) else None, end - start)
            )
            start = end
    actual = make_timeline(session, of).runs(["value"], "until", "size")
    assert_rows_equal(actual.select("key", "time", "value", "until", "size"), expected)


def test_hot_key_is_distributed_across_partitions(strained):
    df = strained.range(4000).selectExpr("'hot' AS key", "id")
    with_next = Timeline(df, ["key"], ["id"]).neighbours(following={"next": "id"})
    assert largest_task_share(with_next.filter("next IS NOT NULL")) < 0.35
    dimension = strained.createDataFrame([("hot", "name")], "key string, name string")
    facts = strained.createDataFrame(df.collect())
    assert largest_task_share(join_dimension(facts, dimension, "key")) < 0.6


def test_repartition_small_input_distributes_identical_rows(spark):
    duplicates = spark.range(0, 3000, numPartitions=1).selectExpr("'same' AS text")
    assert largest_task_share(repartition_small_input(duplicates)) < 0.35


def test_as_of_join(session):
    rng = Random(2)
    prices = {("hot", time): rng.choice([1, 2, None]) for time in range(10, 200, 3)}
    prices["cold", 50] = 7
    keys = ["hot"] * 8 + ["cold", "unknown"]
    sales = [(n, rng.choice(keys), rng.choice([13, n])) for n in range(220)]

    def get_version_as_of(key, at):
        time = max((t for k, t in prices if k == key and t <= at), default=None)
        return time, prices.get((key, time))

    facts = session.createDataFrame(sales, "id int, key string, at int")
    versions = session.createDataFrame(
        [(*version, price) for version, price in prices.items()],
        "key string, since int, price int",
    )
    joined = as_of_join(facts, versions, "key", "at", "id", "since")
    assert_rows_equal(
        joined, [(n, key, at, *get_version_as_of(key, at)) for n, key, at in sales]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    keys = ["hot"] * 50 + ["unknown"] * 50 + [None] * 50 + ["cold", "stray"]
    facts = strained.createDataFrame(list(enumerate(keys)) * 2, "id int, key string")
    dimension = strained.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold", 3)], "key string, name int"
    )
    assert_rows_equal(
        join_dimension(facts, dimension, "key", how), facts.join(dimension, "key", how)
    )


def test_salted_join_preserves_column_pruning(strained, shop, capsys):
    items = read_export(strained, shop, ORDER_ITEMS)
    quantities = strained.range(9).toDF("quantity")
    joined = join_dimension(
        items, quantities, "quantity", "inner", salt_by="order_item_id"
    )
    joined.select("product_sku").explain("formatted")
    plan = capsys.readouterr().out
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )
    assert "_salt" in plan and scanned_columns == {
        "order_item_id",
        "product_sku",
        "quantity",
    }


def test_count_reachable_avoids_join_explosion_with_many_hot_keys(strained):
    # A naive join would produce 400 million rows.
    groups = strained.range(200_000).selectExpr("id DIV 2 AS day", "id % 200 AS key")
    members = strained.range(400_000).selectExpr(
        "id % 200 AS key", "id DIV 4 AS member"
    )
    counts = distinct.count_reachable(groups, members, via="key", name="members")
    assert_rows_equal(counts.groupBy("members").count(), [(2000, 100_000)])


def test_distinct_counts_are_exact_across_hot_and_cold_keys(strained):
    rng = Random(3)
    sizes = [40, 30, 20, 15, 12, *[2] * 20]
    members = {
        (f"k{n}", m)
        for n, size in enumerate(sizes)
        for m in rng.sample(range(70), size)
    }
    groups = {(group, f"k{n}") for group in range(40) for n in rng.sample(range(27), 4)}
    reachable = {
        (group, member)
        for group, key in groups
        for member_key, member in members
        if member_key == key
    }
    counts = distinct.count_reachable(
        strained.createDataFrame(list(groups), "day int, key string"),
        strained.createDataFrame(list(members), "key string, member int"),
        via="key",
        name="members",
        fan_out=5,
    )
    assert_rows_equal(counts, Counter(group for group, _ in reachable).items())


def test_global_row_numbers_are_gapless_across_partitions(strained):
    df = strained.range(1000).selectExpr("id % 2 AS half", "id")
    expected = [(n // 500, n % 500 * 2 + n // 500, n + 1) for n in range(1000)]
    assert_rows_equal(add_global_row_number(df, ["half", "id"], "number"), expected)


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_chain_star_and_cycle(spark, edges_per_task):
    chain = [(f"chain-{n}", f"chain-{n + 1}") for n in range(200)]
    star = [("star-hub", f"star-{n}") for n in range(100)]
    cycle = [(f"cycle-{n}", f"cycle-{(n + 1) % 5}") for n in range(5)]
    edges = spark.createDataFrame(chain + star + cycle * 2, "a string, b string")
    counts_by_component = defaultdict(Counter)
    for node, component in connected_components(edges, edges_per_task).collect():
        counts_by_component[component][node.split("-")[0]] += 1
    actual = sorted(list(counts.items()) for counts in counts_by_component.values())
    assert actual == [[("chain", 201)], [("cycle", 5)], [("star", 101)]]


def test_shortest_hops_handles_shortcuts_and_cycles(spark):
    cycle = [(n, (n + 1) % 9) for n in range(9)]
    edges = spark.createDataFrame([*cycle, (0, 3), (50, 0)], "node int, next_node int")
    origins = spark.createDataFrame([(0,), (99,)], "origin int")
    expected = [
        (0, node, hops) for node, hops in enumerate([0, 1, 2, 1, 2, 3, 4, 5, 6])
    ]
    assert_rows_equal(compute_shortest_hops(origins, edges), [*expected, (99, 99, 0)])


def test_graph_operators_write_each_pair_once_and_remove_intermediate_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    chain = spark.range(20).selectExpr("id AS node", "id + 1 AS next_node")
    hops = compute_shortest_hops(spark.range(1).toDF("origin"), chain)
    (result_dir,) = set(checkpoint_dir.iterdir()) - paths_before
    assert_rows_equal(hops, [(0, n, n) for n in range(21)])
    assert spark.read.parquet(str(result_dir)).count() == 21

    assert connected_components(chain.toDF("a", "b"), edges_per_task=8).count() == 21
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
