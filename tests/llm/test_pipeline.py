from __future__ import annotations

import pytest

import corpus_pipeline
from strongroom.storage.scratch import materialize
from tests.llm.corpus import SYLLABLES, apply_random_edits, generate_text, table

BENCHMARK_ITEM = generate_text(-1, 30)
CLEAN_ROWS = [
    (n, generate_text(n, 120, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)
]
# The insult is synthetic test data.
TOXIC_ROWS = [(n, f"{generate_text(n, 120)} dolt", "aa") for n in range(100, 130)]
INVALID_ROWS = [
    (200, None, None),
    (201, "", "aa"),
    (202, "1 2 3", "bb"),
    (None, generate_text(7, 50), "aa"),
]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[0][1], None),
    (301, apply_random_edits(CLEAN_ROWS[1][1], 1, 0), "bb"),
    CLEAN_ROWS[2],
]
CONTAMINATED_ROWS = [
    (400, f"{generate_text(400, 99)} {apply_random_edits(BENCHMARK_ITEM, 3, 0)}", "aa")
]
LONG_DOCUMENT_ROWS = [(500, generate_text(500, 20_000, "cc"), None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 0) for row in CLEAN_ROWS[:80]] + [
        (row[0], 1) for row in TOXIC_ROWS[:25]
    ]
    tables = {
        "documents": table(spark, []),
        "labels": table(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_rows(spark, folder):
    rows = (
        CLEAN_ROWS
        + TOXIC_ROWS
        + INVALID_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + LONG_DOCUMENT_ROWS
    )
    docs = table(spark, rows)
    columns = docs.columns
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped in zip(
        filter_stages,
        (INVALID_ROWS, TOXIC_ROWS, DUPLICATE_ROWS, CONTAMINATED_ROWS),
        strict=True,
    ):
        docs = materialize(stage(spark, docs, folder))
        for row in dropped:
            rows.remove(row)
        assert docs.columns == columns
        assert sorted(row[:3] for row in docs.collect()) == sorted(rows)
    packed_rows = pack_stage(spark, docs, folder).collect()
    assert sorted(row.doc_id for row in packed_rows if row.piece == 0) == sorted(
        row[0] for row in rows
    )


def test_empty_corpus(spark, folder):
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []
