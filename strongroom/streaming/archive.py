"""The raw archive: all subscribed messages, deduplicated, unmodified and partitioned by table and day."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from strongroom.cdc.messages import read_messages
from strongroom.functions.sql import full_match
from strongroom.model.sources import SourceTable
from strongroom.operators.frames import deduplicate_for_write
from strongroom.sources.change_log import LOG_COLUMNS, LOG_DDL, MESSAGE_ID_COLUMNS
from strongroom.storage.append_only import AppendOnlyTable
from strongroom.storage.scratch import staged
from strongroom.streaming.runner import run_stream

METADATA_COLUMNS = ("source_table", "kind", "change_time", "is_bare")

_ARCHIVE_DDL = f"""
    {LOG_DDL}, source_table string, kind string, change_time timestamp_ntz, is_bare boolean,
    defect string, table_folder string, arrival_date date"""
_ARCHIVED_METADATA_EXPRS = (
    "nvl(source_table, 'unrouted') AS source_table",
    *METADATA_COLUMNS[1:],
)
_FOLDER_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,99}"


class _MessageTable(AppendOnlyTable):
    """An append-only table that expects already staged input and deduplicates it on write."""

    def _staged(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        return nullcontext(df)

    def _gathered(self, df: DataFrame) -> DataFrame:
        return deduplicate_for_write(df, self.partition_by, spread_by="log_offset")


class RawArchive:
    """A message archive that retains the change log's columns, so any load can be replayed from it."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._folder = base_path
        self._table = _MessageTable(
            spark,
            f"{base_path}/raw_messages",
            _ARCHIVE_DDL,
            identity=MESSAGE_ID_COLUMNS,
            partition_by=("table_folder", "arrival_date"),
        )

    def follow(self, stream: DataFrame, every: str | None = None) -> None:
        run_stream(stream, self.write_batch, self._folder, "raw_archive", every)

    def write_batch(self, log: DataFrame, _batch_id: int) -> None:
        with staged(
            read_messages(log, strays=True).select(*LOG_COLUMNS, *METADATA_COLUMNS)
        ) as messages:
            self.add(messages)

    def add(self, messages: DataFrame) -> None:
        """Insert decoded, staged messages with their ``METADATA_COLUMNS``, skipping archived ones.

        A duplicate has the same broker timestamp as the original, so only that day's partition
        needs checking. This catches arbitrarily late duplicates without any streaming state.
        """
        # A message's table name can be arbitrary text; only path-safe names become partitions.
        folder_sql = f"IF({full_match('source_table', _FOLDER_NAME_PATTERN)}, source_table, 'other')"
        df = messages.selectExpr(*LOG_COLUMNS, *_ARCHIVED_METADATA_EXPRS).selectExpr(
            "*",
            "IF(kind IN ('tombstone', 'malformed'), kind, NULL) AS defect",
            f"{folder_sql} AS table_folder",
            "DATE(broker_ts) AS arrival_date",
        )
        self._table.insert(df)

    def messages(self, tables: Sequence[SourceTable] | None = None) -> DataFrame:
        """Read the archived change log, optionally pruned to the partitions of ``tables``."""
        df = self._table.read()
        if tables is not None:
            df = df.filter(col("table_folder").isin([table.name for table in tables]))
        return df.select(*LOG_COLUMNS)

    def meanings(self) -> DataFrame:
        """Return message IDs and ``METADATA_COLUMNS``, decoding only messages stored without metadata."""
        df = self._table.read()
        decoded_df = read_messages(
            df.filter("kind IS NULL").select(*LOG_COLUMNS), strays=True
        )
        stored_df = df.filter("kind IS NOT NULL").select(
            *MESSAGE_ID_COLUMNS, *METADATA_COLUMNS
        )
        return stored_df.union(
            decoded_df.selectExpr(*MESSAGE_ID_COLUMNS, *_ARCHIVED_METADATA_EXPRS)
        )

    def contents(self) -> DataFrame:
        """Return message statistics per table and day, computed from the stored files."""
        return (
            self._table.read()
            .groupBy("source_table", "arrival_date")
            .agg(
                expr("count(*) AS messages"),
                expr("count_if(defect = 'tombstone') AS tombstones"),
                expr("count_if(defect = 'malformed') AS malformed"),
                expr("sum(nvl(length(message_value), 0)) AS value_chars"),
            )
        )
