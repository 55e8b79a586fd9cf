"""Per-task steps of near-duplicate detection: shingling, MinHash signatures and similarity joins."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa

from strongroom.llm.arrays import (
    sizes_to_bounds,
    combine_hashes,
    mix64,
    element_row_indexes,
    concat_ranges,
    slice_batches,
)
from strongroom.llm.words import tokenize_whitespace

_VERIFY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingles have a Jaccard similarity of ``percent`` or more.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold is pruned before
    verification.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    @property
    def least_matches(self) -> int:
        """The minimum number of matching signature coordinates for a pair to be verified."""
        num_hashes = self.coordinates
        threshold = self.percent / 100
        probabilities = (
            comb(num_hashes, n) * threshold**n * (1 - threshold) ** (num_hashes - n)
            for n in range(num_hashes)
        )
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(probabilities)))


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, and the per-text offsets.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    sizes = np.diff(words.bounds)
    counts = np.maximum(sizes - width + 1, sizes > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    text_sizes = np.repeat(sizes, counts)
    shingles = hashes[starts]
    for offset in range(1, width):
        shingles = combine_hashes(
            shingles, hashes.take(starts + offset, mode="clip") * (offset < text_sizes)
        )

    bounds = sizes_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    return shingles[is_new[:-1]], sizes_to_bounds(is_new)[bounds]


def compute_fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a 128-bit digest per shingle set. Empty sets get null so that they never match."""
    shingle_sets = (shingles[start:end] for start, end in pairwise(bounds.tolist()))
    digests = [
        hashlib.sha256(hashes).digest()[:16] if len(hashes) else None
        for hashes in shingle_sets
    ]
    return pa.array(digests, pa.binary())


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the MinHash signature of each non-empty shingle set as a row of tokens.

    Each token is a MinHash value with its lowest bits replaced by the coordinate index.
    """
    starts = bounds[:-1][np.diff(bounds) > 0]
    hash_indexes = np.arange(num_hashes, dtype=np.uint64)
    min_hashes = np.empty((num_hashes, len(starts)), np.uint64)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(min_hashes, mix64(hash_indexes + 1) | 1):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts, out=row
        )
    index_bits = (num_hashes - 1).bit_length()
    return np.ascontiguousarray(
        min_hashes.T >> index_bits << index_bits | hash_indexes
    ).view(np.int64)


class BlockJoin:
    """An inverted-index self-join of a block's ``(text, prefix)`` rows into connected components.

    Candidates are found by merging the posting lists of a document's prefix (its rarest tokens).
    The long posting lists of its other tokens are skipped, and collisions are instead counted by
    comparing signatures with just those candidates. Candidates that reach the match threshold are
    verified on their full shingle sets in descending order of matches, skipping any that are
    already in the document's component.
    """

    def __init__(self, block: pa.Table, config: SimilarityConfig):
        self.percent = config.percent
        self.least_matches = config.least_matches
        text_batches = (batch["text"] for batch in slice_batches(block.to_batches()))
        shingle_batches = [
            compute_shingle_sets(texts, config.shingle_words) for texts in text_batches
        ]
        tokens = np.concatenate(
            [
                compute_signatures(*batch, config.coordinates)
                for batch in shingle_batches
            ]
        )
        self.tokens = (
            pd.factorize(tokens.ravel())[0].astype(np.int32).reshape(tokens.shape)
        )

        self.shingles, unique_shingles = pd.factorize(
            np.concatenate([shingles for shingles, _ in shingle_batches])
        )
        self.sizes = np.concatenate([np.diff(bounds) for _, bounds in shingle_batches])
        self.firsts = sizes_to_bounds(self.sizes)
        self.marked = np.zeros(len(unique_shingles), bool)
        is_shared = np.bincount(self.shingles)[self.shingles] > 1
        self.shared = np.add.reduceat(is_shared, self.firsts[:-1], dtype=np.int64)

        prefixes = block["prefix"].combine_chunks()
        self.prefix_lists = pd.factorize(prefixes.flatten().to_numpy())[0]
        self.prefix_bounds = sizes_to_bounds(prefixes.value_lengths().to_numpy())
        self.postings = element_row_indexes(self.prefix_bounds)[
            np.argsort(self.prefix_lists, kind="stable")
        ]
        self.list_sizes = np.bincount(self.prefix_lists)
        self.list_starts = sizes_to_bounds(self.list_sizes)
        self.component = np.arange(len(tokens))

    def _partners(self, doc: int, search_range: range) -> np.ndarray:
        list_ids = self.prefix_lists[
            self.prefix_bounds[doc] : self.prefix_bounds[doc + 1]
        ]
        postings = self.postings[
            concat_ranges(self.list_starts[list_ids], self.list_sizes[list_ids])
        ]
        candidates = (
            np.flatnonzero(
                np.bincount(postings)[search_range.start : search_range.stop]
            )
            + search_range.start
        )
        candidates = candidates[self.component[candidates] != self.component[doc]]
        candidates = candidates[
            self._enough(
                doc, candidates, np.minimum(self.shared[candidates], self.shared[doc])
            )
        ]
        match_counts = np.count_nonzero(
            self.tokens[candidates] == self.tokens[doc], axis=1
        )
        sort_order = np.argsort(-match_counts, kind="stable")
        return candidates[
            sort_order[: np.count_nonzero(match_counts >= self.least_matches)]
        ]

    def _enough(
        self, doc: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (
            self.sizes[doc] + self.sizes[candidates] - overlap
        )

    def link(self, doc: int, search_range: range) -> None:
        """Merge the component of ``doc`` with that of each similar document in ``search_range``."""
        candidates = self._partners(doc, search_range)
        batch_size = 1
        doc_shingles = self.shingles[self.firsts[doc] : self.firsts[doc + 1]]
        self.marked[doc_shingles] = True
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            sizes = self.sizes[batch]
            hits = self.marked[self.shingles[concat_ranges(self.firsts[batch], sizes)]]
            overlap = np.add.reduceat(hits, sizes_to_bounds(sizes)[:-1], dtype=np.int64)
            for component_id in set(
                self.component[batch[self._enough(doc, batch, overlap)]].tolist()
            ):
                self.component[self.component == component_id] = self.component[doc]
            candidates = candidates[self.component[candidates] != self.component[doc]]
            batch_size = min(16 * batch_size, _VERIFY_BATCH_SIZE)
        self.marked[doc_shingles] = False
