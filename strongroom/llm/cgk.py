"""Approximate matching of benchmark items against texts within a single task.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence of
words. Each step emits the current word, and a random bit derived from the step and the word decides
whether to advance. The walks of two similar sequences quickly resynchronize after an edit, so a
small edit distance maps to a small Hamming distance. Each locality-sensitive hashing (LSH) table
samples a few positions of one walk, and a window is a candidate for every item that it matches at
those positions. Candidates are then verified by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from strongroom.llm.arrays import (
    sizes_to_bounds,
    combine_hashes,
    element_row_indexes,
    concat_ranges,
)
from strongroom.llm.words import tokenize_alphanumeric

TABLES_PER_WALK = 4
MAX_WALKS = 64

_SIZE_RATIO = 1.25
_TRIALS = 1000
_CELLS_PER_CHUNK = 2**21
# Sentinel word for positions past the end of a text. Walks never advance past it.
_PADDING = 0
# Sentinel word for positions before the start of a text. Walks treat it like any other word.
_FILLER = 0x9E3779B9


def _padded_windows(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of ``width`` words per start offset, padded past the end of its text."""
    positions = starts[:, None] + np.arange(width)
    return np.where(
        positions < ends[:, None], words.take(positions, mode="clip"), _PADDING
    )


def _chunk_slices(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    chunk_size = max(1, _CELLS_PER_CHUNK // cells_per_row)
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


@dataclass(frozen=True)
class HashFamily:
    """An LSH family: multipliers ``coins[step, walk]`` and steps ``samples[sample, table, walk]``."""

    coins: np.ndarray
    samples: np.ndarray

    @classmethod
    def draw(cls, width: int, num_samples: int, rng: np.random.Generator) -> HashFamily:
        """Generate a random family. Walks advance half the time, so they need ``2 * width`` steps."""
        coins = rng.integers(2**32, size=(2 * width, MAX_WALKS), dtype=np.uint32) | 1
        steps = rng.random((2 * width, TABLES_PER_WALK, MAX_WALKS)).argsort(axis=0)
        return cls(coins, steps[:num_samples])

    def first(self, num_walks: int) -> HashFamily:
        return HashFamily(self.coins[:, :num_walks], self.samples[:, :, :num_walks])

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the word emitted at each step of each walk, indexed by ``[step, walk, window]``."""
        symbols = np.pad(
            windows.astype(np.uint32), ((0, 0), (0, 1)), constant_values=_PADDING
        )
        num_steps, num_walks = self.coins.shape
        positions = np.tile(np.arange(len(symbols)) * symbols.shape[1], (num_walks, 1))
        embedding = np.empty((num_steps, num_walks, len(symbols)), np.uint32)
        for current, coins in zip(embedding, self.coins[:, :, None]):
            symbols.take(positions, out=current, mode="clip")
            positions += (current * coins) >> 31
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's bucket key in each table, indexed by ``[window, walk, table]``."""
        walk_ids = np.arange(self.coins.shape[1])
        table_ids = TABLES_PER_WALK * walk_ids + np.arange(TABLES_PER_WALK)[:, None]
        keys = np.empty((len(windows), *table_ids.T.shape), np.uint64)
        for chunk in _chunk_slices(len(windows), self.coins.size):
            embedding = self.embed(windows[chunk])
            key = table_ids[:, :, None].astype(np.uint64)
            for steps in self.samples:
                key = key * np.uint64(0x9E3779B97F4A7C15) + embedding[steps, walk_ids]
            keys[chunk] = key.T
        return keys


def calibrate_hash_family(width: int, edits: int, recall: float) -> HashFamily:
    """Return a family with the fewest walks needed to reach ``recall`` on simulated copies.

    Each copy has ``edits`` random edits. Tables sample three positions, or fewer if the target
    cannot be reached with ``MAX_WALKS`` walks.
    """
    rng = np.random.default_rng(width)
    originals, copies, replacements = rng.integers(
        1, 2**32, (3, _TRIALS, width + edits)
    )
    for original, copy, replacement in zip(originals, copies, replacements):
        # Each edit is a deletion, a substitution, or an insertion before the word.
        repeats = np.ones(width + edits, np.int64)
        positions = rng.permutation(width)[:edits]
        repeats[positions] = rng.integers(3, size=len(positions))
        edited = np.repeat(original, repeats)
        write_positions = positions[repeats[positions] > 0]
        edited[sizes_to_bounds(repeats)[write_positions]] = replacement[write_positions]
        copy[:width] = edited[:width]

    for positions in (3, 2, 1):
        family = HashFamily.draw(width, positions, rng)
        collides = family.keys(originals[:, :width]) == family.keys(copies[:, :width])
        meets_recall = (
            np.logical_or.accumulate(collides.any(axis=2), axis=1).mean(axis=0)
            >= recall
        )
        if meets_recall.any():
            return family.first(meets_recall.argmax() + 1)
    raise ValueError(
        f"{edits} edits in {width} words are too many for a recall of {recall}"
    )


def edit_distances(
    items: np.ndarray, sizes: np.ndarray, passages: np.ndarray
) -> np.ndarray:
    """Return each item's minimum word edit distance to a span of its passage, per end position."""
    positions = np.arange(passages.shape[1] + 1, dtype=np.int32)[:, None]
    costs = np.zeros((len(positions), len(passages)), np.int32)
    distances = costs.copy()
    passages = np.ascontiguousarray(passages.T)
    for prefix_len, word in enumerate(items.T, 1):
        costs[1:] = np.minimum(costs[:-1] + (passages != word), costs[1:] + 1)
        costs[0] = prefix_len
        costs = np.minimum.accumulate(costs - positions, axis=0) + positions
        distances[:, sizes == prefix_len] = costs[:, sizes == prefix_len]
    return distances.T


class _LengthBucket:
    """LSH tables for items whose lengths differ no more than an item and its edited copy can."""

    def __init__(
        self, items: np.ndarray, windows: np.ndarray, edits: int, recall: float
    ):
        self.width, self.edits = windows.shape[1], edits
        self.family = calibrate_hash_family(self.width, edits, recall)
        keys = self.family.keys(windows).reshape(len(items), -1)
        buckets, unique_keys = pd.factorize(keys.ravel())
        self.buckets = pd.Index(unique_keys)
        self.members = items[
            np.argsort(buckets, kind="stable") // keys.shape[1]
        ].astype(np.int32)
        self.firsts = sizes_to_bounds(np.bincount(buckets))

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and item indexes of colliding pairs, once per shared bucket."""
        keys = self.family.keys(windows).reshape(len(windows), -1)
        buckets = self.buckets.get_indexer(keys.ravel())
        hits = np.flatnonzero(buckets >= 0)
        starts = self.firsts[buckets[hits]]
        sizes = self.firsts[buckets[hits] + 1] - starts
        return (
            np.repeat(hits // keys.shape[1], sizes),
            self.members[concat_ranges(starts, sizes)],
        )


class ItemIndex:
    """A search index of benchmark items. Matches may differ in up to ``edit_percent`` of words."""

    def __init__(self, texts: pa.Array, edit_percent: int, recall: float):
        tokens = tokenize_alphanumeric(texts)
        self.words = tokens.hashes()
        self.bounds = tokens.bounds
        self.sizes = np.diff(tokens.bounds)
        self.allowed = self.sizes * edit_percent // 100
        self.pairs = pd.Index(
            pd.unique(combine_hashes(self.words[:-1], self.words[1:]))
        )
        self.classes, max_size = [], 0
        while (self.sizes > max_size).any():
            width = int(self.sizes[self.sizes > max_size].min())
            max_size = width * _SIZE_RATIO
            items = np.flatnonzero((self.sizes >= width) & (self.sizes <= max_size))
            edits = int(self.allowed[items].max())
            self.classes.append(
                _LengthBucket(items, self._items(items, width), edits, recall)
            )

    def _items(self, items: np.ndarray, width: int) -> np.ndarray:
        return _padded_windows(
            self.words, self.bounds[items], self.bounds[items + 1], width
        )

    def _verified(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        bucket: _LengthBucket,
        *candidates: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Verify ``(starts, items)`` candidates and yield matches as ``(last word, item, edits)``.

        Adjacent windows collide with the same item, so windows that start in the same segment are
        deduplicated into a single edit distance check.
        """
        starts, items = candidates
        text_starts = bounds[np.searchsorted(bounds, starts, "right") - 1]
        segment_starts = starts - (starts - text_starts) % bucket.width
        starts, items = np.divmod(pd.unique(segment_starts << 32 | items), 2**32)
        ends = bounds[np.searchsorted(bounds, starts, "right")]
        max_size = int(bucket.width * _SIZE_RATIO)
        passage_width = bucket.width + max_size + 2 * bucket.edits
        for chunk in _chunk_slices(len(items), 8 * passage_width):
            passages = _padded_windows(words, starts[chunk], ends[chunk], passage_width)
            chunk_items = items[chunk]
            distances = edit_distances(
                self._items(chunk_items, max_size), self.sizes[chunk_items], passages
            )
            matches = np.stack(
                [
                    starts[chunk] + distances.argmin(axis=1) - 1,
                    chunk_items,
                    distances.min(axis=1),
                ]
            )
            yield matches[:, matches[2] <= self.allowed[chunk_items]]

    def search(self, texts: pa.Array) -> pd.DataFrame:
        """Return ``edits`` and ``last_word`` for the closest match per ``text`` and ``item``.

        Windows start at every word, and also before the start of a text, since a text may begin
        with an item that is missing its leading words. An edit changes at most two bigrams, so a
        window with too few bigrams from the indexed items cannot start a match and is pruned
        before embedding.
        """
        tokens = tokenize_alphanumeric(texts)
        words = tokens.hashes()
        word_to_text = element_row_indexes(tokens.bounds)
        is_known_bigram = (
            self.pairs.get_indexer(combine_hashes(words[:-1], words[1:])) >= 0
        )
        bigram_cumsum = sizes_to_bounds(
            np.pad(is_known_bigram, (0, self.sizes.max(initial=0)))
        ).astype(np.int32)

        match_chunks = [np.empty((3, 0), np.int64)]
        for bucket in self.classes:
            bigram_counts = (
                bigram_cumsum[bucket.width - 1 :][: len(words)]
                - bigram_cumsum[: len(words)]
            )
            min_bigrams = bucket.width - 1 - 2 * bucket.edits
            candidates = np.flatnonzero(bigram_counts >= min_bigrams)
            # Each filler word before the start of the text leaves the window with one less bigram.
            is_text_start = candidates == tokens.bounds[word_to_text[candidates]]
            num_variants = np.where(
                is_text_start, min(2 * bucket.edits + 1, bucket.width), 1
            )
            candidates, left_pads = np.repeat(candidates, num_variants), concat_ranges(
                0 * candidates, num_variants
            )
            meets_threshold = (
                bigram_cumsum[candidates + bucket.width - 1 - left_pads]
                - bigram_cumsum[candidates]
                >= min_bigrams
            )
            candidates = candidates[meets_threshold]
            left_pads = left_pads[meets_threshold]
            for chunk in _chunk_slices(
                len(candidates), bucket.width + TABLES_PER_WALK * MAX_WALKS
            ):
                starts = candidates[chunk]
                ends = tokens.bounds[word_to_text[starts] + 1]
                passages = _padded_windows(
                    words, starts - left_pads[chunk], ends, bucket.width
                )
                passages[np.arange(bucket.width) < left_pads[chunk, None]] = _FILLER
                windows, items = bucket.collisions(passages)
                match_chunks.extend(
                    self._verified(words, tokens.bounds, bucket, starts[windows], items)
                )

        last_word, item_idx, edits = np.concatenate(match_chunks, axis=1)
        text_idx = word_to_text[last_word]
        matches = pd.DataFrame({"text": text_idx, "item": item_idx, "edits": edits})
        matches["last_word"] = last_word - tokens.bounds[text_idx]
        return matches.sort_values([*matches]).drop_duplicates(["text", "item"])
