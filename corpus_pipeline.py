"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and benchmark tables. Every stage except the last filters ``docs`` and preserves all input
columns, regardless of their names. Empty input produces empty output.

Filters are applied by ``doc_id``, so rows with a null id are dropped, and rejecting one row drops
all rows with the same id. The deduplication stage keeps one row for each remaining id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.llm import (
    decontamination,
    languages,
    near_duplicates,
    packing,
    toxicity,
)
from strongroom.llm.frames import deduplicate_by_id, exclude_documents
from strongroom.llm.queries import SEQUENCE_LENGTH, read_table, build_training_pieces
from strongroom.storage.scratch import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on rows with a ``lang`` label. Without any, all documents are dropped.
    """
    predictions = languages.identify_languages(docs, languages.fit_language_model(docs))
    return exclude_documents(docs, predictions.filter("ambiguous"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop the documents it flags. Keep all if no labels exist."""
    model = toxicity.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(
        docs, toxicity.score_toxicity(docs, model).filter("predicted = 1")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents are linked at 80% similarity of five-word shingles. Texts with no words are kept.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    return exclude_documents(deduplicate_by_id(docs), groups.filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return exclude_documents(
        docs, decontamination.find_benchmark_matches(docs, benchmark)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each piece with its token ids and position.

    A null text produces only the end-of-text token.
    """
    return packing.pack_pieces(build_training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_clear_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
