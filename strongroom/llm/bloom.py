"""A blocked Bloom filter that is built and probed with built-in expressions only.

A key picks one block of four 64-bit words and sets two bits in each. So the filter is a table with
a row per block, a probe is one equi-join, and building it is one aggregate of bitwise ORs.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from strongroom.operators.skew import join_dimension
from strongroom.storage.scratch import materialize

# About 30 MB in memory, and enough for eight million keys.
MAX_BROADCAST_BLOCKS = 2**19

_WORDS = [f"_word{number}" for number in range(4)]


def _block_index(key: str, blocks: int) -> str:
    return f"pmod(xxhash64({key}), {blocks}L) AS _block"


def _bit_masks(key: str) -> list[str]:
    """Per word, the key's two bits. A shift takes only the low six bits of its distance."""
    bits = [
        f"shiftleft(1L, INT(shiftright(xxhash64(1, {key}), {6 * n}) & 63))"
        for n in range(8)
    ]
    return [f"({first} | {second})" for first, second in zip(bits[::2], bits[1::2])]


@dataclass(frozen=True)
class BloomFilter:
    table: DataFrame
    blocks: int
    broadcast_blocks: int = MAX_BROADCAST_BLOCKS

    @classmethod
    def of(cls, rows: DataFrame, key: str, bits_per_key: float = 16) -> BloomFilter:
        """The filter of a column. At 16 bits per key, about one other key in 800 passes it."""
        blocks = max(1, ceil(rows.count() * bits_per_key / (64 * len(_WORDS))))
        words = (
            expr(f"bit_or({mask}) AS {word}")
            for word, mask in zip(_WORDS, _bit_masks(key))
        )
        return cls(
            materialize(rows.groupBy(expr(_block_index(key, blocks))).agg(*words)),
            blocks,
        )

    def probe(self, rows: DataFrame, key: str) -> DataFrame:
        """Add ``possible``, which is false only if the key is certainly not in the filter.

        A filter of more than ``broadcast_blocks`` is joined by a shuffle, with hot blocks salted.
        """
        placed = rows.selectExpr("*", _block_index(key, self.blocks))
        if self.blocks <= self.broadcast_blocks:
            joined = placed.join(broadcast(self.table), "_block", "left")
        else:
            joined = join_dimension(placed, self.table, "_block")
        is_set = " AND ".join(
            f"{mask} & ~{word} = 0" for word, mask in zip(_WORDS, _bit_masks(key))
        )
        return joined.selectExpr("*", f"nvl({is_set}, false) AS possible").drop(
            "_block", *_WORDS
        )


def bloom_prefilter(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop most of the rows that an inner join to ``wanted`` would shuffle in vain.

    The rows stay as they are if no useful filter is small enough to broadcast.
    """
    bits_per_key = min(
        16, MAX_BROADCAST_BLOCKS * 64 * len(_WORDS) // max(wanted.count(), 1)
    )
    if bits_per_key < 4:
        return rows
    probed = BloomFilter.of(wanted, key, bits_per_key).probe(rows, key)
    return probed.filter("possible").select(rows.columns)
