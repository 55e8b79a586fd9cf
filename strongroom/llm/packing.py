"""Sequence packing of document pieces using best two fit (Friesen and Langston, 1991)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from strongroom.storage.scratch import materialize

PIECES_PER_GROUP = 200_000
# The assignments for this many pieces take about 70 MB as a broadcast hash table.
MAX_BROADCAST_PIECES = 1_000_000


class _UnpackedPieces:
    """Unpacked pieces, indexed by length.

    The available lengths are also stored as forward and reversed bitsets, so that one shift and
    one ``&`` find all pairs with a given sum.
    """

    def __init__(self, lengths: Sequence[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.pieces: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = self.mirrored = 0
        for piece in reversed(range(len(lengths))):
            self.put(piece)

    def _flip(self, length: int) -> None:
        self.bits ^= 1 << length
        self.mirrored ^= 1 << (self.capacity - length)

    def put(self, piece: int) -> None:
        length = self.lengths[piece]
        if not self.pieces[length]:
            self._flip(length)
        self.pieces[length].append(piece)

    def take(self, length: int) -> int:
        if len(self.pieces[length]) == 1:
            self._flip(length)
        return self.pieces[length].pop()

    def longest(self, free_space: int) -> int:
        """Return the largest available length that fits in ``free_space``, or -1 if none does."""
        return (self.bits & ((2 << free_space) - 1)).bit_length() - 1

    def tightest_pair(
        self, lower_bound: int, free_space: int
    ) -> tuple[int, int] | None:
        """Return two lengths with the largest sum in ``(lower_bound, free_space]``, or None.

        Ties go to the most balanced pair, which saves short pieces for later gaps.
        """
        shortest = (self.bits & -self.bits).bit_length() - 1
        for total in range(free_space, max(lower_bound, 2 * shortest - 1), -1):
            pair_bits = self.bits & (self.mirrored >> (self.capacity - total))
            max_shorter = (
                total // 2 if len(self.pieces[total // 2]) > 1 else (total - 1) // 2
            )
            shorter = (pair_bits & ((2 << max_shorter) - 1)).bit_length() - 1
            if shorter >= 0:
                return total - shorter, shorter
        return None


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indexes into ``lengths``.

    Each bin is filled greedily with the longest piece that fits. Its smallest piece is then swapped
    for two others if they leave less free space. A piece that is alone in its bin is never swapped,
    as it would only need a bin of its own later.
    """
    unpacked = _UnpackedPieces(lengths, capacity)
    while unpacked.bits:
        packed, free_space = [], capacity
        while (length := unpacked.longest(free_space)) >= 0:
            packed.append(unpacked.take(length))
            free_space -= length
        smallest = lengths[packed[-1]]
        if len(packed) > 1 and (
            pair := unpacked.tightest_pair(smallest, smallest + free_space)
        ):
            unpacked.put(packed.pop())
            packed.extend(map(unpacked.take, pair))
        yield packed


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each ``(doc_id, piece, length, ...)`` row a ``sequence_id`` and an ``offset`` in it.

    Pieces are hash-partitioned into groups of about ``pieces_per_group``, so each group has the
    corpus's length distribution regardless of input order or duplicates. Each group leaves one
    partial sequence. Only lengths are packed; the other columns are joined back afterwards.

    Ties in length are broken by ``doc_id`` and ``piece``. Duplicate rows and null ids are packed
    like any other. A length that is null or outside 0 to ``capacity`` raises an error. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and empty input returns no rows.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "row")]
        )
        lengths = group["length"].fill_null(-1).to_pylist()
        if not 0 <= min(lengths) <= max(lengths) <= capacity:
            raise ValueError(f"every length must be from 0 to {capacity}")
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_index, packed in enumerate(best_two_fit(lengths, capacity)):
            offset = 0
            for piece in packed:
                sequence_ids[piece], offsets[piece] = bin_index, offset
                offset += lengths[piece]
        sequence_ids = sequence_ids * n_groups + group["group"][0].as_py()
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    fields = pieces.drop("sequence_id", "offset").select(struct("*").alias("fields"))
    indexed_pieces = materialize(
        fields.withColumn("row", monotonically_increasing_id())
    )
    n_pieces = indexed_pieces.count()
    n_groups = max(1, ceil(n_pieces / pieces_per_group))
    bucketed = indexed_pieces.selectExpr(
        f"pmod(xxhash64(row), {n_groups}) AS group",
        *("row", "fields.doc_id", "fields.piece", "fields.length"),
    )
    assignments = bucketed.groupBy("group").applyInArrow(
        pack_group, "row long, sequence_id long, offset long"
    )
    assignments = (
        broadcast(assignments) if n_pieces <= MAX_BROADCAST_PIECES else assignments
    )
    return indexed_pieces.join(assignments, "row").select(
        "fields.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, with ``doc_ids`` and ``offsets`` to mask attention."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
