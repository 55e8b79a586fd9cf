"""Parquet tables with atomic commits and snapshot isolation for readers.

Every write goes to a new directory under ``data``. It becomes visible once a versioned manifest
under ``releases`` lists it, so a run that fails before the commit leaves the table unchanged.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strongroom.operators.frames import create_empty_df
from strongroom.storage import files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSnapshot:
    """One version of a table: its schema and its directories, relative to ``data``."""

    schema: StructType
    folders: tuple[str, ...]


@dataclass(frozen=True)
class PublishedTable:
    """A table that is overwritten in full or, if it has a ``date_column``, by date partition.

    Superseded directories are retained for readers of older snapshots. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    date_column: str | None = None

    def release_number(self) -> int:
        """Return the current snapshot's version number, or 0 if nothing has been published."""
        manifest_name = files.find_max_file_name(
            self.spark, f"{self.path}/releases/*.json"
        )
        return int(manifest_name.removesuffix(".json")) if manifest_name else 0

    def current(self) -> TableSnapshot | None:
        version = self.release_number()
        if not version:
            return None
        manifest = json.loads(files.read_text(self.spark, self._release_path(version)))
        return TableSnapshot(
            StructType.fromJson(manifest["schema"]), tuple(manifest["folders"])
        )

    def exists(self) -> bool:
        return self.release_number() > 0

    def read(self, snapshot: TableSnapshot | None = None) -> DataFrame:
        """Read a snapshot, by default the current one. Later writes do not affect the result."""
        snapshot = snapshot or self.current()
        if snapshot is None:
            raise FileNotFoundError(f"nothing is published at {self.path}")
        if not snapshot.folders:
            return create_empty_df(self.spark, snapshot.schema)
        reader = self.spark.read.schema(snapshot.schema).option(
            "basePath", f"{self.path}/data"
        )
        paths = (f"{self.path}/data/{folder}" for folder in snapshot.folders)
        return reader.parquet(*paths).selectExpr(*snapshot.schema.names)

    def draft(self, df: DataFrame, unless_empty: bool = False) -> TableSnapshot:
        """Write ``df`` as an uncommitted snapshot that is not yet visible to readers.

        Date-partitioned tables are aggregates with a bounded number of rows per date, so each
        partition is written as a single file.
        """
        write_dir = f"write=w{uuid4().hex}"
        writer = df.write
        if self.date_column:
            num_partitions = self.spark.sparkContext.defaultParallelism
            writer = df.repartition(num_partitions, self.date_column).write.partitionBy(
                self.date_column
            )
        writer.parquet(f"{self.path}/data/{write_dir}")
        snapshot = TableSnapshot(df.schema, (write_dir,))
        if unless_empty and self.read(snapshot).isEmpty():
            fs, hadoop_path = files.resolve_hadoop_path(
                self.spark, f"{self.path}/data/{write_dir}"
            )
            fs.delete(hadoop_path, True)
            return TableSnapshot(df.schema, ())
        return snapshot

    def publish(self, snapshot: TableSnapshot) -> None:
        manifest = {"schema": snapshot.schema.jsonValue(), "folders": snapshot.folders}
        manifest_path = self._release_path(self.release_number() + 1)
        files.create_text_atomically(self.spark, manifest_path, json.dumps(manifest))
        logger.info("published %s", manifest_path)

    def replace(self, df: DataFrame) -> PublishedTable:
        """Overwrite the entire table with ``df``."""
        self.publish(self.draft(df))
        return self

    def replace_dates(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite only the given date partitions, clearing those that have no rows in ``df``."""
        self.publish_dates(self.draft(df), dates)

    def publish_dates(self, snapshot: TableSnapshot, dates: Iterable[date]) -> None:
        target_partitions = {f"{self.date_column}={day}" for day in dates}
        retained_dirs = [
            f
            for partition, f in self._date_folders(self.current()).items()
            if partition not in target_partitions
        ]
        new_dirs = [
            f
            for partition, f in self._date_folders(snapshot).items()
            if partition in target_partitions
        ]
        self.publish(TableSnapshot(snapshot.schema, (*retained_dirs, *new_dirs)))

    def sizes(self, snapshot: TableSnapshot) -> list[int]:
        """Return the size in bytes of each directory in a snapshot."""
        resolved_paths = (
            files.resolve_hadoop_path(self.spark, f"{self.path}/data/{name}")
            for name in snapshot.folders
        )
        return [
            fs.getContentSummary(hadoop_path).getLength()
            for fs, hadoop_path in resolved_paths
        ]

    def unused_folders(self) -> list[str]:
        """List write directories the current snapshot does not reference, for retention cleanup."""
        snapshot = self.current()
        referenced_dirs = (
            {folder.partition("/")[0] for folder in snapshot.folders}
            if snapshot
            else set()
        )
        names = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in names if name not in referenced_dirs
        ]

    def _date_folders(self, snapshot: TableSnapshot | None) -> dict[str, str]:
        partition_dirs = {}
        for folder in snapshot.folders if snapshot else ():
            write_dir, _, partition = folder.partition("/")
            partitions = (
                [partition]
                if partition
                else files.list_names(self.spark, f"{self.path}/data/{write_dir}")
            )
            partition_dirs.update({name: f"{write_dir}/{name}" for name in partitions})
        return partition_dirs

    def _release_path(self, version: int) -> str:
        return f"{self.path}/releases/{version:010d}.json"
