from __future__ import annotations

import numpy as np
import pytest

from strongroom.llm.languages import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_document_rows,
    generate_text,
    table,
)


def make_labelled_documents(seeds: range, num_words: int) -> list[tuple]:
    langs = [*SYLLABLES, "aa", "aa"]
    return [(n, generate_text(n, num_words, langs[n % 5]), langs[n % 5]) for n in seeds]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(spark, make_labelled_documents(range(60), 80) + EDGE_CASE_ROWS),
        trust_rows=40,
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 60])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages)
    num_bits = codewords.shape[1]
    min_distance = (
        num_bits - (codewords @ codewords.T)[np.triu_indices(languages, 1)].max()
    ) // 2
    corrupted = codewords * np.where(
        np.arange(num_bits) < (min_distance - 1) // 2, -1, 1
    )
    decoder = LanguageModel(
        [], codewords, np.empty(0), np.full(codewords.shape, 1 / num_bits)
    )
    assert min_distance >= 3
    assert decoder.shares(corrupted).argmax(axis=1).tolist() == list(range(languages))


def test_classifies_unseen_texts_ignoring_lang_column(spark, model):
    rows = make_labelled_documents(range(100, 200), 8) + make_labelled_documents(
        range(201, 202), 50_000
    )
    mislabelled_df = table(spark, [(doc_id, text, "zz") for doc_id, text, _ in rows])
    predictions = identify_languages(mislabelled_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [lang for _, _, lang in rows]
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_edge_cases_and_unknown_scripts(spark, model):
    predictions = identify_languages(
        table(spark, EDGE_CASE_ROWS + make_document_rows(["ქართული ენა"])), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    undetermined = {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {9001: 0, 9002: 0, 9003: 0, 9005: 0}
    assert {row.doc_id for row in predictions if row.ambiguous} >= {0, *undetermined}


def test_models_with_tied_single_or_no_languages(spark):
    cases = {"yx": ("x", 0.5, True), "x": ("x", 1, False), "": ("und", 0, True)}
    for langs, expected in cases.items():
        fitted_model = fit_language_model(
            table(spark, [(1, "same words", lang) for lang in langs])
        )
        assert (
            identify_languages(
                table(spark, make_document_rows(["words"])), fitted_model
            ).first()[1:]
            == expected
        )
    assert identify_languages(table(spark, []), fitted_model).collect() == []
