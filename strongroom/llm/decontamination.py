"""Detect documents that contain an exact or approximate copy of a benchmark item."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, struct

from strongroom.llm.arrays import slice_batches
from strongroom.llm.cgk import ItemIndex
from strongroom.llm.frames import select_texts
from strongroom.operators.frames import union_all
from strongroom.operators.skew import join_dimension
from strongroom.storage.scratch import materialize

BLOCK_BYTES = 64 * 2**20

# Estimated index size per item: a fixed cost for the hash tables plus a cost per byte of text.
_INDEX_BYTES = "4096 + 4 * octet_length(text)"
_SLICE_BYTES = 2**21


def _find_block_matches(
    texts: DataFrame, item_ids: pa.Array, index: ItemIndex
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            text_idx, item_idx, edits, last_word = (
                index.search(batch["text"]).to_numpy().T
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "item_id": item_ids.take(item_idx),
                    "item_words": index.sizes[item_idx],
                    "edits": edits,
                    "last_word": last_word,
                }
            )

    schema = "doc_id long, item_id long, item_words long, edits long, last_word long"
    return texts.mapInArrow(search_batches, schema)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = 20,
    recall: float = 0.99,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item ``(item_id, text)`` found in it.

    A passage matches if its word-level edit distance to the item is at most ``edit_percent`` of
    ``item_words``. Words are case-insensitive alphanumeric runs. Every match is verified: ``edits``
    is the distance of the closest passage found, and ``last_word`` is its zero-based end position,
    with ties going to the earliest. Exact copies are always found, and copies at the edit limit are
    found with probability at least ``recall``.

    Documents are never shuffled. The benchmark is hash-partitioned into blocks with an index size
    of about ``block_bytes``, and each index is sent to the tasks for one scan of the corpus.

    Texts and items that are null or have no words never match. Duplicate documents each produce
    their own rows, while items are deduplicated. Null ids are preserved. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    items = benchmark.selectExpr("BIGINT(item_id) AS item_id", "STRING(text) AS text")
    items = items.filter("text IS NOT NULL").distinct()
    num_blocks = ceil(
        (items.agg(expr(f"sum({_INDEX_BYTES})")).first()[0] or 1) / block_bytes
    )
    texts, match_dfs = select_texts(documents), []
    for block_id in range(num_blocks):
        block = items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        ).toArrow()
        item_ids, item_texts = (column.combine_chunks() for column in block.columns)
        index = ItemIndex(item_texts, edit_percent, recall)
        match_dfs.append(materialize(_find_block_matches(texts, item_ids, index)))
    return union_all(match_dfs)


def flag_contamination(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``n_items``, and the closest ``item_id`` and ``edits`` per input row.

    Ties go to the lowest item id. Rows with the same ``doc_id``, including null, get the same result.
    """
    match_summary = matches.groupBy(struct("doc_id").alias("id")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min(struct("edits", "item_id")).alias("best"),
    )
    ids = documents.selectExpr("struct(BIGINT(doc_id) AS doc_id) AS id")
    return join_dimension(ids, match_summary, "id").selectExpr(
        "id.doc_id",
        "best IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "best.item_id",
        "best.edits",
    )
