"""Connected components and reachability. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from strongroom.operators.skew import join_dimension
from strongroom.storage.scratch import new_scratch_path, materialize, staged, tidy

EDGES_PER_TASK = 250_000


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized = materialize(df)
    return materialized, materialized.count()


def _find_local_roots(ranked_edges: DataFrame, chunk_size: int) -> DataFrame:
    """Within each chunk of edges, map every node to the lowest-ranked node it is connected to."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) > chunk_size:
                edges = pa.Table.from_batches(buffer)
                yield find_roots(edges[:chunk_size].to_batches())
                buffer = edges[chunk_size:].to_batches()
        if buffer:
            yield find_roots(buffer)

    def find_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        node_ids = pa.concat_arrays(
            [batch[side] for side in ("a", "b") for batch in batches]
        )
        ranks = np.concatenate(
            [batch[side] for side in ("a_rank", "b_rank") for batch in batches]
        )

        # Index the nodes in rank order.
        encoded = node_ids.dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        node_ranks = np.empty(len(encoded.dictionary), np.int64)
        node_ranks[endpoints] = ranks
        rank_order = np.argsort(node_ranks)
        left, right = np.argsort(rank_order)[endpoints].reshape(2, -1)

        # Union-find: link each edge's higher root to its lower root, then compress the paths.
        root = np.arange(len(rank_order))
        while (root[left] != root[right]).any():
            pairs = np.stack([root[left], root[right]])
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while (root != root[root]).any():
                root = root[root]

        nodes = encoded.dictionary.take(rank_order)
        return pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(root),
                "rank": node_ranks[rank_order][root],
            }
        )

    node_type = ranked_edges.schema["a"].dataType.simpleString()
    return ranked_edges.mapInArrow(
        process_chunks, f"node {node_type}, root {node_type}, rank bigint"
    )


@tidy
def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign a ``component`` id to each ``node`` of the undirected edges ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration assigns random
    ranks and merges every node into its lowest-ranked candidate, so the iteration count is
    logarithmic in the graph's size regardless of its diameter. Here the candidates include not only
    neighbours but all nodes connected within a chunk of ``edges_per_task`` edges. The materialized
    edges are already hash-partitioned, independent of node degree, so chunking needs no shuffle.
    """
    edges, edge_count = _materialize_and_count(edges.select("a", "b").distinct())
    mappings = []
    while edge_count:
        ranks = {
            f"{side}_rank": xxhash64(lit(len(mappings)), side) for side in ("a", "b")
        }
        coalesced = edges.coalesce(ceil(edge_count / edges_per_task))
        roots = _find_local_roots(coalesced.withColumns(ranks), edges_per_task)
        mapping = materialize(
            roots.groupBy("node").agg(expr("min_by(root, rank) AS component"))
        )
        mappings.append(mapping)
        if edge_count <= edges_per_task:
            break
        contracted = edges
        for side in ("a", "b"):
            targets = mapping.toDF(side, f"new_{side}")
            contracted = join_dimension(
                contracted, targets, side, "inner", counted_in=edges
            )
        edges, edge_count = _materialize_and_count(
            contracted.filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = join_dimension(
            mapping, components.toDF("component", "final"), "component"
        )
        components = materialize(
            resolved.selectExpr("node", "nvl(final, component) AS component")
        )
    return components


def compute_shortest_hops(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin`` to itself and every reachable ``node``.

    ``edges`` are directed pairs ``(node, next_node)``. Runs a breadth-first search from all origins
    at once. Each hop appends only its frontier (the newly visited pairs) to the result directory.
    Previously visited pairs are scanned, but shuffled only when the frontier is large.
    """
    spark = origins.sparkSession
    join_keys = ["origin", "node"]
    path = new_scratch_path(spark, "reached")
    frontier = origins.selectExpr("origin", "origin AS node").distinct()
    reader = spark.read.schema(f"{frontier.schema.toDDL()}, hops int")
    with staged(edges.select("node", "next_node").distinct()) as distinct_edges:
        for hops in count():
            frontier.withColumn("hops", lit(hops)).write.mode("append").parquet(path)
            visited = reader.parquet(path)
            stored_frontier = visited.filter(f"hops = {hops}")
            if stored_frontier.isEmpty():
                return visited
            candidates = join_dimension(
                distinct_edges, stored_frontier, "node", "inner"
            )
            candidates = candidates.selectExpr("origin", "next_node AS node").distinct()
            frontier = candidates.join(
                visited.join(candidates, join_keys, "left_semi"), join_keys, "left_anti"
            )
