"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Index each document by its coordinate-value pairs (*tokens*) and count each posting list.
2. Collapse documents with identical shingle sets to one representative for the remaining steps.
3. Apply prefix filtering: two signatures that agree in enough coordinates share one of their
   rarest few tokens (the *prefix*). Most documents share no prefix token and are pruned here.
4. Group the members of each prefix posting list by its *leader*. Similar documents' lists have
   the same few leaders, so a text is shuffled a few times, not once per list or per pair.
5. For each leader, count collisions and verify candidate pairs in bounded-size blocks. Each block
   emits only a spanning forest, and the forests' connected components are the duplicate groups.

An ``entry`` is a hash of a row's id and text, which distinguishes rows that share an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from strongroom.llm.arrays import to_list_array, sizes_to_bounds, slice_batches
from strongroom.llm.bloom import bloom_prefilter
from strongroom.llm.frames import select_texts
from strongroom.llm.minhash import (
    BlockJoin,
    SimilarityConfig,
    compute_fingerprints,
    compute_shingle_sets,
    compute_signatures,
)
from strongroom.operators.frames import get_first_row_per_key
from strongroom.operators.graphs import connected_components
from strongroom.operators.skew import join_dimension
from strongroom.storage.scratch import materialize, tidy

BLOCK_BYTES = 4 * 2**20

_SKETCH_SCHEMA = """doc_id bigint, entry bigint, n_shingles bigint, weight bigint, fingerprint binary,
    tokens array<bigint>"""
_LINKS_SCHEMA = (
    "leader bigint, entry bigint, doc_id bigint, root bigint, with_leader boolean"
)


def _build_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, bounds = compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            sizes = np.diff(bounds)
            tokens = compute_signatures(shingles, bounds, similarity.coordinates)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "entry": batch["entry"],
                    "n_shingles": sizes,
                    "weight": pc.add(
                        pc.binary_length(batch["text"]), 8 * similarity.coordinates
                    ),
                    "fingerprint": compute_fingerprints(shingles, bounds),
                    "tokens": to_list_array(
                        tokens.ravel(), sizes_to_bounds(sizes > 0) * tokens.shape[1]
                    ),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA).withColumn(
        "row", monotonically_increasing_id()
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each entry whose shingle set occurs in multiple rows to the ``first`` of those rows."""
    fingerprints = sketches.select("doc_id", "entry", "fingerprint").dropna()
    representatives = fingerprints.groupBy("fingerprint").agg(
        F.min(struct("doc_id", "entry")).alias("first"), count("*").alias("n")
    )
    duplicates = join_dimension(
        fingerprints,
        materialize(representatives.filter("n > 1")),
        "fingerprint",
        "inner",
    )
    return duplicates.select("doc_id", "entry", "first").distinct()


def _build_prefixes(
    sketches: DataFrame, exact_duplicates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``prefix``, minus unshared tokens, of each distinct shingle set that may match.

    ``company`` is the sum of the log lengths of all posting lists that contain the set.
    """
    postings = sketches.filter("doc_id IS NOT NULL").selectExpr(
        "row", "explode(tokens) AS token"
    )
    shared_tokens = materialize(
        postings.groupBy("token").agg(count("*").alias("n")).filter("n > 1")
    )
    shared_postings = join_dimension(
        bloom_prefilter(postings, shared_tokens, "token"),
        shared_tokens,
        "token",
        "inner",
        postings,
    )
    suffix_length = similarity.least_matches - 1
    return (
        shared_postings.repartition("row")
        .groupBy("row")
        .agg(collect_list(struct("n", "token")).alias("lists"))
        .filter(f"size(lists) > {suffix_length}")
        .withColumn("lists", sort_array("lists"))
        .join(sketches, "row")
        .selectExpr(
            "entry",
            "weight",
            "aggregate(lists.n, 0D, (total, n) -> total + ln(n)) AS company",
            f"slice(lists.token, 1, size(lists) - {suffix_length}) AS prefix",
        )
        .distinct()
        .join(exact_duplicates.filter("entry != first.entry"), "entry", "left_anti")
    )


def _assign_leaders(prefixes: DataFrame) -> DataFrame:
    """Pair each entry with the ``leader`` of each of its prefix posting lists.

    The leader is the member with the highest ``company``, as it is likely most similar to the rest.
    """
    postings = prefixes.selectExpr(
        "entry", "weight", "company", "explode(prefix) AS token"
    )
    leaders = postings.groupBy("token").agg(
        F.max(struct("company", "entry"))["entry"].alias("leader"),
        count("*").alias("n"),
    )
    assignments = join_dimension(
        postings.drop("company"), leaders.filter("n > 1"), "token", "inner"
    )
    return assignments.select("leader", "entry", "weight").distinct()


def _assign_blocks(members: DataFrame, keys: list[str], block_bytes: int) -> DataFrame:
    """Hash each key's members into ``blocks`` of about ``block_bytes``, and add ``block``.

    Only keys that need multiple blocks are looked up. There are few of them, so the join can
    usually avoid shuffling the members by key.
    """
    block_count = expr(
        f"INT(least(ceil(sum(weight) / {block_bytes}), count(*))) AS blocks"
    )
    hot_keys = materialize(members.groupBy(*keys).agg(block_count).filter("blocks > 1"))
    with_block_counts = join_dimension(members, hot_keys, keys).fillna({"blocks": 1})
    return with_block_counts.selectExpr("*", "INT(pmod(entry, blocks)) AS block")


def _link_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run the similarity join per ``(leader, left, right)`` tile and return members' local roots.

    A single-block tile is self-joined. A two-block tile compares only pairs across the blocks.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("doc_id", "ascending")])
        entries, doc_ids, blocks = (
            tile[name].to_numpy() for name in ("entry", "doc_id", "block")
        )
        join = BlockJoin(tile, similarity)
        is_self_join = tile["left"][0] == tile["right"][0]
        left_size = np.count_nonzero(blocks == blocks[0])
        for doc in range(1 if is_self_join else left_size, len(tile)):
            join.link(doc, range(doc if is_self_join else left_size))
        is_leader = entries == tile["leader"][0].as_py()
        return (
            tile.select(["leader", "entry", "doc_id"])
            .append_column("root", [doc_ids[join.component]])
            .append_column(
                "with_leader", [np.isin(join.component, join.component[is_leader])]
            )
        )

    keys = ["leader", "left", "right"]
    members = tiles.select(*keys, "block", "entry").join(texts, "entry")
    return members.groupBy(*keys).applyInArrow(link_tile, _LINKS_SCHEMA)


def _build_similarity_edges(
    leader_groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return edges ``(a, b)`` that span each connected component of the similarity graph.

    Small leader groups share a block. A large group is split into blocks, with its leader
    replicated to each. Members connected to the leader form one component, so a cluster of near
    duplicates is resolved in linear time. Only the remaining members are then compared against
    every block of the group, so no link is lost.
    """
    block_assignments = materialize(
        _assign_blocks(leader_groups, ["leader"], block_bytes)
    )
    block_expr = (
        "explode(IF(entry = leader, sequence(0, blocks - 1), array(block))) AS block"
    )
    n_shared_blocks = ceil(
        (leader_groups.agg(F.sum("weight")).first()[0] or 1) / block_bytes
    )
    leader_expr = f"IF(blocks = 1, pmod(leader, {n_shared_blocks}), leader) AS leader"
    single_block_tiles = block_assignments.selectExpr(
        "leader", "entry", "blocks", block_expr
    ).selectExpr(leader_expr, "entry", "block", "block AS left", "block AS right")
    links = materialize(_link_tiles(single_block_tiles, texts, similarity))

    large_groups = block_assignments.filter("blocks > 1 AND entry != leader").select(
        "leader", "entry", "weight"
    )
    large_groups = materialize(
        large_groups.join(links.filter("entry != leader"), ["leader", "entry"])
    )
    if not large_groups.filter("NOT with_leader").isEmpty():
        reassigned = materialize(
            _assign_blocks(large_groups, ["leader", "with_leader"], block_bytes)
        )
        block_counts = reassigned.groupBy("leader").agg(
            expr("max(IF(with_leader, blocks, 0)) AS settled"),
            expr("max(IF(with_leader, 0, blocks)) AS open"),
        )
        # Blocks connected to the leader get negative ids and pair only with unresolved blocks.
        tiles = (
            join_dimension(
                reassigned, block_counts.filter("open > 0"), "leader", "inner"
            )
            .selectExpr(
                "leader",
                "entry",
                "IF(with_leader, -1 - block, block) AS block",
                "explode(sequence(IF(with_leader, 0, -settled), open - 1)) AS other",
            )
            .selectExpr(
                "*", "least(block, other) AS left", "greatest(block, other) AS right"
            )
        )
        links = links.union(_link_tiles(tiles, texts, similarity))
    return links.filter("doc_id != root").selectExpr("doc_id AS a", "root AS b")


@tidy
def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit
    hash. ``component_id`` is the minimum id in a connected component of near duplicates, and that
    document is ``kept``. No posting list, block or group is truncated.

    A null text or one without words has no shingles and no links. A row with a null id has no links
    and a null component, and is kept. Rows that share an id share their links and their component.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(documents).withColumn("entry", xxhash64("doc_id", "text"))
    sketches = materialize(_build_sketches(texts, similarity))
    exact_duplicates = materialize(_find_exact_duplicates(sketches))
    prefixes = materialize(_build_prefixes(sketches, exact_duplicates, similarity))
    prefiltered = get_first_row_per_key(
        bloom_prefilter(texts, prefixes, "entry"), ["entry"], ["doc_id"]
    )
    candidates = materialize(
        prefiltered.join(prefixes.select("entry", "prefix"), "entry")
    )
    similarity_edges = _build_similarity_edges(
        materialize(_assign_leaders(prefixes)), candidates, similarity, block_bytes
    )
    exact_edges = exact_duplicates.selectExpr(
        "doc_id AS a", "first.doc_id AS b"
    ).filter("a != b")
    components = connected_components(similarity_edges.union(exact_edges))

    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    component_ids = join_dimension(components, min_ids, "component").selectExpr(
        "node AS doc_id", "least"
    )
    return join_dimension(
        sketches.select("doc_id", "n_shingles"), component_ids, "doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(least, doc_id) AS component_id",
        "nvl(least = doc_id, true) AS kept",
    )
