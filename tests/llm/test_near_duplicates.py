from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from strongroom.llm.minhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from strongroom.llm.near_duplicates import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_document_rows,
    generate_text,
    table,
    sort_rows,
    tokenize_words,
)


def brute_force_duplicate_groups(rows, similarity: SimilarityConfig) -> list[tuple]:
    shingle_size = similarity.shingle_words
    shingle_sets = []
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + shingle_size]) for start in starts})
        )
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        overlap = len(left & right)
        if 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return sort_rows(
        (doc, len(shingles), components[doc], components[doc] == doc)
        for doc, shingles in shingle_sets
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    words = [f"w{n}" for n in range(300)]
    shingle_sets = compute_shingle_sets(
        pa.array([" ".join(words[:200]), None, " ".join(words[100:])]), 1
    )
    left_signature, right_signature = compute_signatures(*shingle_sets, 2048)
    assert np.mean(left_signature == right_signature) == pytest.approx(1 / 3, abs=0.04)
    assert len(set(left_signature)) == 2048


def test_edge_cases_short_texts_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(22)]
    texts = ["One", "one ", "one two", "ONE\ntwo", "one two one", "É", "é", "", None]
    # Sharing 17 of 20 shingles exactly meets the 85% threshold; 16 falls below it.
    texts += [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    texts += [
        generate_text(1, 40_000),
        apply_random_edits(generate_text(1, 40_000), 200, 1),
    ]
    rows = (
        make_document_rows(texts)
        + EDGE_CASE_ROWS
        + [(None, "one", None), (50, "one", None)]
    )
    rows += [
        (50, generate_text(2, 90), None),
        (51, apply_random_edits(generate_text(2, 90), 1, 1), None),
    ]
    groups_df = near_duplicate_groups(table(spark, rows), SimilarityConfig(3, 85))
    assert sort_rows(groups_df.collect()) == brute_force_duplicate_groups(
        rows, SimilarityConfig(3, 85)
    )


def test_splitting_large_buckets_into_blocks_preserves_components(strained):
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    outliers = [apply_random_edits(base, 7, seed) for seed in range(30)]
    texts = [base] * 40 + [
        apply_random_edits(base, 1 + seed % 5, 100 + seed) for seed in range(90)
    ]
    texts += outliers + [
        apply_random_edits(text, 1, 500 + n) for n, text in enumerate(outliers)
    ]
    texts += [f"{passage} {generate_text(n, n % 25)}" for n in range(50)] + [
        generate_text(3, 200)
    ]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], 3, 1000 + step))
    rows = make_document_rows(texts[::-1])
    groups_df = near_duplicate_groups(
        table(strained, rows), SimilarityConfig(), block_bytes=40_000
    )
    assert sort_rows(groups_df.collect()) == brute_force_duplicate_groups(
        rows, SimilarityConfig()
    )


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
