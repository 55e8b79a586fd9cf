"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from strongroom.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    element_row_indexes,
    concat_ranges,
    slice_batches,
)
from strongroom.llm.frames import select_texts
from strongroom.llm.words import TokenizedTexts, tokenize_whitespace
from strongroom.operators.frames import estimate_size_bytes

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TASK_BYTES = 128 * 2**20
_SLOTS = 2**21
_STORED_IDS = 2**23
_MAX_CACHED_IDS = 255
_WORDS_PER_CALL = 32
_PROBE_TEXT = "Two  words,\tthen it's\n\n42 (more) à la carte. "


def _flatten(rows: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(rows), np.uint32)


def _ignores_spacing(tokenizer: Tokenizer) -> bool:
    """Check whether a probe text encodes to the same ids as its words encoded separately."""
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [_PROBE_TEXT, *_PROBE_TEXT.split()], add_special_tokens=False
    )
    return text_encoding.ids == [
        token for encoding in word_encodings for token in encoding.ids
    ]


class _TextEncoder:
    """Encodes a batch of texts into a flat array of token ids and per-text offsets."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode
        rows = [
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return _flatten(rows), sizes_to_bounds(np.fromiter(map(len, rows), np.int64))


class _WordEncoder(_TextEncoder):
    """Produces the same ids using a fixed-size word cache, calling the tokenizer only on misses.

    Each slot holds a word's hash and a packed span: the offset of its ids in the store, with the
    id count in the lowest byte. The cache is reset when the store fills up.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.slots = np.zeros(_SLOTS, [("hash", "u8"), ("span", "u4")])
        self.store = np.empty(
            _STORED_IDS, np.min_scalar_type(max(tokenizer.get_vocab().values()))
        )
        self.used = 0

    def _learn(self, words: TokenizedTexts, word_indexes: np.ndarray) -> np.ndarray:
        """Encode the selected words, append their ids to the store, and return their offsets."""
        data = words.data.tobytes()
        spans = zip(
            words.starts[word_indexes].tolist(), words.ends[word_indexes].tolist()
        )
        word_strings = [data[start:end].decode() for start, end in spans]
        chunk_starts = np.arange(0, len(word_strings), _WORDS_PER_CALL)
        ids, word_ids = [], []
        for chunk_start in chunk_starts:
            chunk = word_strings[chunk_start : chunk_start + _WORDS_PER_CALL]
            encoded = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            word_ids.append(encoded.word_ids)
        token_to_word = _flatten(word_ids) + np.repeat(
            chunk_starts, np.fromiter(map(len, ids), np.int64)
        )
        bounds = self.used + sizes_to_bounds(
            np.bincount(token_to_word, minlength=len(word_strings))
        )
        if bounds[-1] > len(self.store):
            self.store = np.resize(self.store, bounds[-1])
        self.store[self.used : bounds[-1]] = _flatten(ids)
        self.used = bounds[-1]
        return bounds

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.used > 0.9 * _STORED_IDS:
            self.slots[:], self.used = 0, 0
        words = tokenize_whitespace(texts, lower_case=False)
        hashes = words.hashes()
        slots = (hashes & np.uint64(len(self.slots) - 1)).view(np.int64)
        entries = self.slots.take(slots)

        misses = np.flatnonzero(entries["hash"] != hashes)
        codes, unique_hashes = pd.factorize(hashes[misses])
        unique_misses = np.empty(len(unique_hashes), np.int64)
        unique_misses[codes] = misses
        store_bounds = self._learn(words, unique_misses)
        spans = entries["span"].astype(np.int64)
        starts = spans >> 8
        sizes = spans & _MAX_CACHED_IDS
        starts[misses], sizes[misses] = (
            store_bounds[codes],
            np.diff(store_bounds)[codes],
        )

        to_cache = unique_misses[sizes[unique_misses] <= _MAX_CACHED_IDS]
        entries["hash"][to_cache], entries["span"][to_cache] = (
            hashes[to_cache],
            starts[to_cache] << 8 | sizes[to_cache],
        )
        self.slots[slots[to_cache]] = entries[to_cache]
        return (
            self.store[concat_ranges(starts, sizes)].astype(np.uint32),
            sizes_to_bounds(sizes)[words.bounds],
        )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). ``tokenizer_file`` is in the format of the ``tokenizers``
    library and is read on the driver.

    A null or empty text yields only ``end_id``. Every input row is processed, including duplicates
    and null ids. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder_cls = _WordEncoder if _ignores_spacing(tokenizer) else _TextEncoder

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_cls(tokenizer)
        for batch in slice_batches(batches):
            ids, bounds = encoder.encode(batch["text"])
            sizes = np.diff(bounds) + 1
            piece_bounds = sizes_to_bounds(-(-sizes // max_length))
            doc_indexes = element_row_indexes(piece_bounds)
            piece_indexes = np.arange(piece_bounds[-1]) - piece_bounds[doc_indexes]
            lengths = np.minimum(
                sizes[doc_indexes] - piece_indexes * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indexes),
                    "piece": piece_indexes.astype(np.int32),
                    "start": piece_indexes * max_length,
                    "length": lengths,
                    "ids": to_binary_array(
                        np.insert(ids, bounds[1:], end_id), sizes_to_bounds(lengths)
                    ),
                }
            )

    # The word cache is per task, so coalesce small partitions while keeping every core busy.
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores, min(ceil(estimate_size_bytes(documents) / _TASK_BYTES), 2**30)
    )
    return (
        select_texts(documents)
        .coalesce(num_partitions)
        .mapInArrow(tokenize_partition, _PIECES_SCHEMA)
    )
