"""Keyed tables that a stream upserts into on each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from strongroom.operators.frames import get_first_row_per_key, create_empty_df
from strongroom.operators.skew import join_dimension
from strongroom.storage.published import PublishedTable
from strongroom.storage.segments import COMPACTION_THRESHOLD, SegmentStore, key_zone_sql

DELETED_COLUMN = "is_deleted"


class UpsertTable:
    """A merge-on-read table: each batch appends its rows, and reads return the latest row per key.

    Replays are idempotent for batches that derive their rows from ``read(before=batch_id)``.
    Rows are clustered into zones by the first key column, so a lookup scans only the zones of its
    keys. Small batches are compacted into one once ``compact_after`` of them accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self._segments = SegmentStore(
            PublishedTable(spark, path), key_zone_sql(key[0]), compact_after
        )
        self._ddl = ddl
        self._key = key

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before the given batch ID.

        ``matching`` filters rows by key and must hold distinct values of the leading key columns.
        """
        snapshot = self._segments.table.current()
        if snapshot is None:
            return create_empty_df(self._segments.table.spark, self._ddl)
        df = self._segments.read(snapshot, near=matching)
        if before is not None:
            df = df.filter(col("batch_id") < before)
        if matching is not None:
            df = join_dimension(df, matching, matching.columns, "left_semi").selectExpr(
                *df.columns
            )
        if len(snapshot.folders) > 1:
            df = self._latest(df)
        return df.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN, "batch_id")

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one row per key and return the written rows. A true ``is_deleted`` deletes the key."""
        self._segments.merge(
            lambda stored_df: self._latest(stored_df.filter(f"batch_id < {batch_id}"))
        )
        is_deleted = col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)
        segment = self._segments.add(
            df.withColumns(
                {DELETED_COLUMN: is_deleted, "batch_id": lit(batch_id).cast("bigint")}
            )
        )
        return self._segments.read(segment).drop(DELETED_COLUMN, "batch_id")

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_first_row_per_key(df, self._key, ["batch_id DESC"])
