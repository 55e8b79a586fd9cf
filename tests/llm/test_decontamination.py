from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.cgk import ItemIndex, edit_distances
from strongroom.llm.decontamination import find_benchmark_matches, flag_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_document_rows,
    generate_text,
    table,
    sort_rows,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_IDS_STRATEGY = st.lists(st.integers(1, 3), min_size=1, max_size=9)


def min_edit_distance(item: list, passage: list) -> int:
    costs = [0] * (len(passage) + 1)
    for i, item_word in enumerate(item, 1):
        prev_costs, costs = costs, [i]
        for j, passage_word in enumerate(passage):
            costs.append(
                min(
                    prev_costs[j] + (item_word != passage_word),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY)
@settings(deadline=None, database=None)
def test_edit_distances_match_reference_implementation(item, passage):
    costs = edit_distances(
        np.array([[*item, 0]]), np.array([len(item)]), np.array([passage])
    )
    assert costs.min() == min_edit_distance(item, passage)


def test_high_recall_at_edit_limit_without_false_positives():
    items = [generate_text(n, 8 + 3 * n) for n in range(40)]
    injected = [
        (n % 40, len(items[n % 40].split()) // 5 + n // 320 * 3) for n in range(400)
    ]
    texts = [
        f"{generate_text(1000 + n, n % 30)} {apply_random_edits(items[item_idx], edits, n)} {generate_text(2000 + n, n % 7)}"
        for n, (item_idx, edits) in enumerate(injected)
    ]
    expected = {}
    for text_idx, (item_idx, _) in enumerate(injected):
        words = items[item_idx].split()
        if (edits := min_edit_distance(words, texts[text_idx].split())) <= len(
            words
        ) / 5:
            expected[text_idx, item_idx] = edits
    matches = ItemIndex(pa.array(items), 20, 0.99).search(pa.array(texts))
    actual = {(row.text, row.item): row.edits for row in matches.itertuples()}
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected) and len(expected) < len(texts)


def test_high_recall_for_left_truncated_items_at_start_of_text():
    for size in (15, 31, 49):
        items, num_dropped = [generate_text(n, size) for n in range(300)], size // 5
        suffixes = (" ".join(item.split()[num_dropped:]) for item in items)
        texts = [
            f"{suffix} {generate_text(1000 + n, n % 30)}"
            for n, suffix in enumerate(suffixes)
        ]
        matches = ItemIndex(pa.array(items), 20, 0.99).search(pa.array(texts))
        actual = set(matches.itertuples(index=False))
        assert actual <= {
            (n, n, num_dropped, size - num_dropped - 1) for n in range(300)
        }
        assert len(actual) >= 0.99 * len(texts)


def test_match_does_not_span_two_texts():
    words = generate_text(1, 30).split()
    index = ItemIndex(pa.array([" ".join(words)]), 20, 0.99)
    assert index.search(pa.array([" ".join(words[:15]), " ".join(words[15:])])).empty
    assert index.search(pa.array([None, ""], pa.string())).empty


def test_flags_contamination_with_edge_cases_and_multiple_benchmark_blocks(strained):
    short_item = generate_text(1, 30, "cc")
    long_item = generate_text(2, 400)
    items = [
        (1, short_item),
        (1, short_item),
        (0, short_item),
        (None, long_item),
        (3, None),
        (4, "?!"),
        (5, "twice"),
    ]
    texts = [
        f"{generate_text(3, 40_000)} {short_item.upper().replace(' ', ', ')}",
        apply_random_edits(long_item, 60, 1),
        " ".join(short_item.split()[:20]),
    ]
    documents = table(
        strained,
        make_document_rows(texts) + EDGE_CASE_ROWS + [(None, short_item, None)],
    )
    matches = find_benchmark_matches(
        documents, table(strained, items, BENCHMARK_SCHEMA), block_bytes=15_000
    )
    assert (0, 1, 30, 0, 40_029) in sort_rows(matches.collect())
    results = flag_contamination(documents, matches).collect()
    assert len(results) == documents.count()
    assert sort_rows(row[:4] for row in results if row.contaminated) == sort_rows(
        [
            (0, True, 2, 0),
            (1, True, 1, None),
            *[(9004, True, 1, 5), (None, True, 2, 0)] * 2,
        ]
    )


def test_empty_tables(spark):
    documents = table(spark, make_document_rows(["a b"]))
    benchmark = table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    assert find_benchmark_matches(documents.limit(0), benchmark).collect() == []
    assert find_benchmark_matches(documents, benchmark.limit(0)).collect() == []
