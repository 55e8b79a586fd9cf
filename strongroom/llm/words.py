"""Tokenize and hash the words in a batch of texts without allocating a string per word."""

from __future__ import annotations

import string
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strongroom.llm.arrays import sizes_to_bounds, combine_hashes

SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if lower_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


_CASE_PRESERVING_TABLE = _build_translation_table(string.whitespace, lower_case=False)
_LOWERCASE_TABLE = _build_translation_table(string.whitespace, lower_case=True)
_ALPHANUMERIC_TABLE = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), True
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


class TokenizedTexts(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    Every word has a space on either side. A null text has no words.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def _eights(self, offsets: np.ndarray) -> np.ndarray:
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[offsets]

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes of words with at least ``size`` bytes, and their prefixes.

        Each prefix is the first ``size`` bytes (1 to 8), packed into a uint64.
        """
        word_indexes = np.flatnonzero(self.ends - self.starts >= size)
        return word_indexes, self._eights(self.starts[word_indexes]) << np.uint64(
            64 - 8 * size
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in 8-byte chunks."""
        sizes = self.ends - self.starts
        chunk_counts = (sizes + 7) >> 3
        chunk_bounds = sizes_to_bounds(chunk_counts)
        chunk_indexes = np.arange(chunk_bounds[-1]) - np.repeat(
            chunk_bounds[:-1], chunk_counts
        )
        chunks = self._eights(np.repeat(self.starts, chunk_counts) + 8 * chunk_indexes)
        chunks[chunk_bounds[1:] - 1] <<= (8 * (-sizes & 7)).view(np.uint64)
        sums = np.add.reduceat(
            combine_hashes(chunk_indexes.view(np.uint64), chunks), chunk_bounds[:-1]
        )
        return combine_hashes(sizes.view(np.uint64), sums)


def _tokenize(texts: pa.Array, table: bytes) -> TokenizedTexts:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *encoded, b" " * 8]).translate(table), np.uint8
    )
    in_word = data != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    text_starts = sizes_to_bounds(np.fromiter(map(len, encoded), np.int64) + 1)
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, text_starts))


def tokenize_whitespace(texts: pa.Array, lower_case: bool = True) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Lowercasing applies only to ASCII letters."""
    return _tokenize(texts, _LOWERCASE_TABLE if lower_case else _CASE_PRESERVING_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into runs of Unicode letters and digits, after NFKC and case folding."""
    normalized = [
        unicodedata.normalize("NFKC", text or "").casefold()
        for text in texts.to_pylist()
    ]
    cleaned = pc.replace_substring_regex(
        pa.array(normalized, pa.string()), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return _tokenize(cleaned, _ALPHANUMERIC_TABLE)
