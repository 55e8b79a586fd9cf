from __future__ import annotations

import os
import random
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strongroom.llm import tokens
from strongroom.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from strongroom.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    generate_text,
    table,
    sort_rows,
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def pack_lengths(lengths, capacity) -> list[list[int]]:
    return [
        [lengths[i] for i in piece_indices]
        for piece_indices in best_two_fit(lengths, capacity)
    ]


def test_swaps_smallest_piece_for_better_fitting_pair():
    # Greedy packing alone would need three bins: 5 + 4, 4 + 3 + 2 and 2.
    assert pack_lengths([5, 4, 4, 3, 2, 2], 10) == [[5, 3, 2], [4, 4, 2]]


def test_piece_is_not_paired_with_itself():
    assert pack_lengths([6, 3, 2], 10) == [[6, 3], [2]]
    assert pack_lengths([6, 3, 2, 2], 10) == [[6, 2, 2], [3]]


@given(st.lists(st.integers(0, 20), max_size=60))
@settings(deadline=None, database=None)
def test_every_piece_is_packed_once_and_no_bin_overflows(lengths):
    bins = list(best_two_fit(lengths, 20))
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in piece_indices) <= 20 for piece_indices in bins)


def test_bin_count_is_near_lower_bound_for_realistic_lengths():
    rng = random.Random(0)
    lengths = [min(2048, ceil(rng.lognormvariate(6.2, 0.9))) for _ in range(20_000)]
    assert len(pack_lengths(lengths, 2048)) <= 1.001 * sum(lengths) / 2048


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    rows = make_document_rows(
        [generate_text(1, 3000, "bb"), "a " * 15, "a " * 16, "Don't, DON'T\r\nstop."]
    )
    rows += EDGE_CASE_ROWS
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 16):
            chunk = np.array(ids[start : start + 16], "<u4")
            expected.append((doc_id, start // 16, start, len(chunk), chunk.tobytes()))
    pieces = tokenize_into_pieces(table(spark, rows), tokenizer_file(name), 16, 0)
    assert sort_rows(pieces.collect()) == sort_rows(expected)


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 8)
    monkeypatch.setattr(tokens, "_STORED_IDS", 500)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = tokens._WordEncoder(tokenizer)
    for text in [
        *(generate_text(seed % 4, 40) for seed in range(12)),
        generate_text(1, 900),
        "",
        "a",
        "a",
    ]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_sequences_are_contiguous_and_pieces_round_trip(strained):
    rows = (
        make_document_rows(generate_text(n, n % 40) for n in range(200))
        + EDGE_CASE_ROWS
    )
    pieces = tokenize_into_pieces(table(strained, rows), tokenizer_file(), 64, 0)
    conflicting_columns_df = pieces.selectExpr("*", "1 AS row", "2 AS offset")
    packed_df = pack_pieces(conflicting_columns_df, 64, pieces_per_group=100)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(pieces.collect())
    for row in packed_rows:
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.05 * sum(row.length for row in packed_rows) / 64


def test_oversized_piece_raises(spark):
    pieces = spark.sql("SELECT 1 AS doc_id, 0 AS piece, 65 AS length")
    with pytest.raises(Exception, match="every length must be from 0 to 64"):
        pack_pieces(pieces, 64).collect()


def test_empty_table(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(table(spark, []), tokenizer_file(), 8, 0), 8
        ).collect()
        == []
    )
