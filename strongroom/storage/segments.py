"""Segmented tables that are appended to per batch and support data skipping for small lookups."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from strongroom.operators.frames import filter_by_values
from strongroom.storage.published import PublishedTable, TableSnapshot

COMPACTION_THRESHOLD = 8

_ZONE_COLUMN = "_zone"


def key_zone_sql(column: str) -> str:
    return f"pmod(hash({column}), 4096)"


def date_zone_sql(column: str) -> str:
    return f"nvl(unix_date(DATE({column})), 0)"


@dataclass(frozen=True)
class SegmentStore:
    """Stores each batch as a folder of a published table, sorted by the integer expression ``zone``.

    Sorting lets Parquet statistics skip the row groups and pages outside the requested zones.
    """

    table: PublishedTable
    zone: str
    merge_from: int = COMPACTION_THRESHOLD

    def read(self, snapshot: TableSnapshot, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot, optionally restricted to the zones of the rows in ``near``."""
        df = self.table.read(snapshot)
        if near is not None:
            df = filter_by_values(df, _ZONE_COLUMN, near.selectExpr(self.zone))
        return df.drop(_ZONE_COLUMN)

    def add(self, df: DataFrame) -> TableSnapshot:
        """Append the rows atomically and return the new segment. An empty batch leaves no files."""
        current_snapshot = self.table.current()
        sorted_df = self._zoned(df).sortWithinPartitions(_ZONE_COLUMN)
        segment = self.table.draft(sorted_df, unless_empty=current_snapshot is not None)
        if segment.folders:
            existing_folders = current_snapshot.folders if current_snapshot else ()
            self.table.publish(
                TableSnapshot(segment.schema, existing_folders + segment.folders)
            )
        return segment

    def merge(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the newest segments into one once there are at least ``merge_from`` of them.

        Compaction is size-tiered: a segment larger than all later ones combined is skipped. Both
        the segment count and write amplification therefore grow logarithmically with table size.
        """
        snapshot = self.table.current()
        if snapshot is None or len(snapshot.folders) < self.merge_from:
            return
        sizes = self.table.sizes(snapshot)
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        if len(sizes) - start >= self.merge_from:
            to_compact = TableSnapshot(snapshot.schema, snapshot.folders[start:])
            df = self._zoned(transform(self.read(to_compact)))
            compacted = self.table.draft(
                df.hint("rebalance", _ZONE_COLUMN).sortWithinPartitions(_ZONE_COLUMN)
            )
            self.table.publish(
                TableSnapshot(
                    snapshot.schema, snapshot.folders[:start] + compacted.folders
                )
            )

    def _zoned(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.zone} AS {_ZONE_COLUMN}")
