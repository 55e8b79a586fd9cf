"""Append-only Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from secrets import randbelow

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strongroom.operators.frames import (
    repartition_for_write,
    create_empty_df,
    filter_by_values,
)
from strongroom.operators.skew import can_broadcast
from strongroom.storage import files
from strongroom.storage.published import PublishedTable
from strongroom.storage.scratch import staged
from strongroom.storage.segments import SegmentStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table whose inserts skip existing rows, so repeated or partial writes are safe.

    ``identity`` lists the non-null key columns that identify a row. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    ddl: str
    identity: Sequence[str]
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return create_empty_df(self.spark, self.ddl)
        return self.spark.read.schema(self.ddl).parquet(self.path)

    def insert(self, df: DataFrame, precedence: Sequence[str] = ()) -> None:
        """Append the rows whose key is not in the table. ``df`` must have one row per key.

        With ``precedence``, a row is also appended if it sorts before every existing row with the
        same key on those columns; readers then take the first row in that order.
        """
        if not self.exists():
            self._append(df)
            return
        existing_df = self.read()
        if can_broadcast(existing_df.select(*self.identity, *precedence)):
            self._append(self._absent(df, existing_df, precedence))
            return
        with self._staged(df) as batch:
            # An anti-join cannot broadcast its left side. Semi-joining the table to the batch keys
            # first lets a small batch be broadcast, so the table is scanned but never shuffled.
            batch_keys = batch.select(*self.identity)
            matching_df = self.near(batch).join(
                batch_keys, list(self.identity), "left_semi"
            )
            self._append(self._absent(batch, matching_df, precedence))

    def near(self, batch: DataFrame) -> DataFrame:
        """Read the rows that may match the batch's keys, pruning on the last partition column."""
        existing_df = self.read()
        for column in self.partition_by[-1:]:
            existing_df = filter_by_values(existing_df, column, batch.select(column))
        return existing_df

    def _absent(
        self, df: DataFrame, existing_df: DataFrame, precedence: Sequence[str]
    ) -> DataFrame:
        join_conditions = [f"old.{name} = new.{name}" for name in self.identity]
        if precedence:
            old_cols, new_cols = (
                ", ".join(f"{alias}.{c}" for c in precedence)
                for alias in ("old", "new")
            )
            join_conditions.append(f"struct({old_cols}) <= struct({new_cols})")
        return df.alias("new").join(
            existing_df.alias("old"), expr(" AND ".join(join_conditions)), "anti"
        )

    def _staged(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        return staged(df)

    def _gathered(self, df: DataFrame) -> DataFrame:
        return (
            repartition_for_write(df, *self.partition_by) if self.partition_by else df
        )

    def _append(self, df: DataFrame) -> None:
        df = self._gathered(df)
        # With the default attempt ID, this job would also commit files left by a killed job.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", randbelow(2**31)
        )
        writer.mode("append").partitionBy(*self.partition_by).parquet(self.path)
        logger.info("%s is up to date", self.path)


@dataclass(frozen=True)
class SegmentedTable(AppendOnlyTable):
    """An append-only table for many small batches, each committed atomically.

    ``zone`` is a numeric SQL expression that must be equal for rows with the same key; an insert
    reads only the zones in its batch. The table exists once its first insert completes, even if
    that insert was empty.
    """

    zone: str = field(kw_only=True)

    @property
    def segments(self) -> SegmentStore:
        return SegmentStore(PublishedTable(self.spark, self.path), self.zone)

    def exists(self) -> bool:
        return self.segments.table.exists()

    def read(self) -> DataFrame:
        return self.near(None)

    def near(self, batch: DataFrame | None) -> DataFrame:
        snapshot = self.segments.table.current()
        return (
            self.segments.read(snapshot, batch)
            if snapshot
            else create_empty_df(self.spark, self.ddl)
        )

    def _append(self, df: DataFrame) -> None:
        self.segments.add(df)
        self.segments.merge()
