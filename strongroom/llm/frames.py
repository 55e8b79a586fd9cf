"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, struct, xxhash64

from strongroom.operators.frames import get_first_row_per_key, repartition_small_input
from strongroom.operators.skew import join_dimension
from strongroom.storage.scratch import materialize

# About 60 MB as a hash table.
MAX_BROADCAST_IDS = 1_000_000

_SAMPLE_HASH_BUCKETS = 2**40
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def repartition_texts(df: DataFrame) -> DataFrame:
    """Repartition to use all cores, and cap Arrow batches at 2 MB unless the session sets a limit.

    Tasks process slices of at most that size, and each batch is buffered several times in transit.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, "2m")
    return repartition_small_input(df)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return repartition_texts(
        documents.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "CAST(text AS STRING) AS text"
        )
    )


def bounded_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a deduplicated sample of about ``sample_size`` rows, or all distinct rows if they fit.

    Rows are sampled by content hash, so the result is deterministic across runs and retries.
    """
    fraction = min(1.0, sample_size / max(df.count(), 1))
    return df.filter(
        pmod(xxhash64(*df.columns), lit(_SAMPLE_HASH_BUCKETS))
        < fraction * _SAMPLE_HASH_BUCKETS
    ).distinct()


def _join_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join to a materialized table of distinct ids, broadcasting it if it is small enough."""
    if ids.count() <= MAX_BROADCAST_IDS:
        return documents.join(broadcast(ids), "doc_id", how).select(documents.columns)
    nested_df = documents.select("doc_id", struct("*").alias("fields"))
    return join_dimension(nested_df, ids, "doc_id", how).select("fields.*")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return all columns of the documents whose ``doc_id`` is neither null nor in ``rejected``."""
    rejected_ids = materialize(rejected.select("doc_id").distinct())
    return _join_ids(documents.filter("doc_id IS NOT NULL"), rejected_ids, "left_anti")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first per ``doc_id``. Only duplicated ids' rows are shuffled."""
    duplicate_ids = materialize(
        documents.groupBy("doc_id").count().filter("count > 1").drop("count")
    )
    if duplicate_ids.isEmpty():
        return documents
    duplicates_df = _join_ids(documents, duplicate_ids, "left_semi").select(
        "doc_id", struct("*").alias("fields")
    )
    deduped_df = get_first_row_per_key(
        duplicates_df, ["doc_id"], ["fields.text", "to_json(fields)"]
    ).select("fields.*")
    return _join_ids(documents, duplicate_ids, "left_anti").union(deduped_df)
