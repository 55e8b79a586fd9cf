"""Queries that run each corpus operator on a data directory's tables with production settings."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from strongroom.llm import (
    decontamination,
    languages,
    near_duplicates,
    packing,
    perplexity,
    quality,
    tokens,
    toxicity,
    warc,
)
from strongroom.llm.minhash import SimilarityConfig
from strongroom.storage.scratch import new_scratch_path

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
TOKENIZER = "word_bpe_49k.json"
# The pages have no capture timestamp, and a fixed one keeps the archives reproducible.
CAPTURED_AT = datetime(2025, 1, 15)
# Files roll over only within a shard, so the limit is below a 32 MB shard's compressed size.
ARCHIVE_FILE_BYTES = 4 * 2**20

# Reference DuckDB query for the output of :func:`archive_pages`.
ARCHIVE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        nullif(min(page_id) OVER (PARTITION BY html), page_id) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    IF(payload_bytes >= 100 AND original IS NOT NULL, 'revisit', 'response') AS record_type,
    IF(payload_bytes >= 100, original, NULL) AS refers_to
FROM payloads
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether CRC-32 of ``doc_id`` as a string, mod ``n_folds``, is ``fold``. False for null."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _insert_after_doc_id(df: DataFrame, column: Column) -> DataFrame:
    return df.select("doc_id", column, *df.drop("doc_id").columns)


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER}"
    return tokens.tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(with_checksums, SEQUENCE_LENGTH)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return each record's metadata."""
    archive_dir = out_dir or new_scratch_path(spark, "archive")
    warc.write_warc(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        CAPTURED_AT,
        ARCHIVE_FILE_BYTES,
    )
    return warc.read_warc(spark, archive_dir).selectExpr(
        "page_id",
        "nvl(BIGINT(length(payload)), payload_bytes) AS payload_bytes",
        "nvl(sha2(payload, 256), payload_digest) AS payload_digest",
        "record_type",
        "refers_to",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base check and default rules."""
    documents = read_table(spark, data_dir, "documents")
    return quality.apply_cascade(documents, quality.plan_cascade(documents)).drop(
        "rejected_by"
    )


def text_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class bigram model trained with one seventh held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = perplexity.fit_class_model(documents.filter(~held_out))
    return _insert_after_doc_id(perplexity.score_texts(documents, model), held_out)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates transitively, at 85% similarity over three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(documents, SimilarityConfig(3, 85))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most a fifth of its words edited."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    matches = decontamination.find_benchmark_matches(documents, benchmark)
    return decontamination.flag_contamination(documents, matches)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained with one quarter held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = languages.fit_language_model(documents.filter(~held_out))
    return _insert_after_doc_id(
        languages.identify_languages(documents, model), held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a toxicity classifier trained with one fifth of labels held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity_model(documents, labels)
    return _insert_after_doc_id(toxicity.score_toxicity(documents, model), held_out)
