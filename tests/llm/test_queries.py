"""Test the operators with production settings on realistic tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from strongroom.llm import queries
from strongroom.llm.minhash import SimilarityConfig
from tests.compare import assert_matches_sql
from tests.llm.corpus import sort_rows
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_quality import measured_plainly

PER_DOCUMENT_QUERIES = (
    queries.duplicate_groups,
    queries.text_perplexities,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.document_languages,
    queries.contaminated_documents,
    queries.packed_pieces,
)


@pytest.fixture(scope="module")
def result_of(spark, shop):
    """Run all queries concurrently and yield a getter for each result, joined to documents and labels."""
    documents, labels = (
        pd.read_parquet(f"{shop}/{t}.parquet") for t in ("documents", "labels")
    )
    labelled_documents = documents.merge(labels, how="left")

    def run_query(query) -> pd.DataFrame:
        return labelled_documents.merge(
            query(spark, shop).toArrow().to_pandas(), how="outer", on="doc_id"
        )

    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(run_query, query) for query in PER_DOCUMENT_QUERIES
        }
        yield lambda query: futures[query].result()


def held_out(df: pd.DataFrame, fold: int, num_folds: int) -> pd.DataFrame:
    assert list(df.held_out) == [
        crc32(b"%d" % doc_id) % num_folds == fold for doc_id in df.doc_id
    ]
    return df[df.held_out]


def test_duplicate_groups(result_of):
    df = result_of(queries.duplicate_groups)
    actual = df[["doc_id", "n_shingles", "component_id", "kept"]].itertuples(
        index=False
    )
    assert sort_rows(actual) == brute_force_duplicate_groups(
        zip(df.doc_id, df.text), SimilarityConfig(3, 85)
    )


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(result_of):
    held_out_df = held_out(result_of(queries.text_perplexities), 2, 7)
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.9


def test_quality_metrics_and_verdicts(result_of):
    df = result_of(queries.quality_verdicts)
    metrics = df.loc[:, "n_words":"base_failed"].itertuples(index=False)
    assert list(metrics) == list(map(measured_plainly, df.text))
    eval_df = df[df.quality.notna() & ~df.base_failed]
    assert (eval_df.kept == eval_df.quality).mean() > 0.98


def test_toxicity_accuracy_on_held_out_documents(result_of):
    held_out_df = held_out(result_of(queries.toxicity_scores), 0, 5).dropna(
        subset="toxic"
    )
    assert (held_out_df.predicted == held_out_df.toxic).mean() > max(
        0.95, 1 - held_out_df.toxic.mean()
    )


def test_language_accuracy_on_held_out_documents(result_of):
    held_out_df = held_out(result_of(queries.document_languages), 2, 4)
    assert (held_out_df.lang_pred == held_out_df.lang).mean() > 0.99


def test_contamination_flags_match_substring_search(result_of, shop):
    items = pd.read_parquet(f"{shop}/benchmark.parquet").text.str.casefold()
    df = result_of(queries.contaminated_documents)
    contains_item = [
        any(item in text for item in items) for text in df.text.str.casefold()
    ]
    assert list(df.contaminated) == contains_item and any(contains_item)


def test_packed_pieces(result_of):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER}"
    )
    df = result_of(queries.packed_pieces)
    for text, pieces in df.groupby("text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert set(zip(pieces.start, pieces.ids_crc32)) == {
            (start, crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        }
    assert df.sequence_id.nunique() <= ceil(df.length.sum() / 2048) + 1


def test_archived_pages(spark, large_shop):
    records = queries.archive_pages(spark, large_shop)
    assert_matches_sql(records, queries.ARCHIVE_RECORDS_SQL, large_shop)
