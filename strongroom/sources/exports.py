"""Read source table exports: one Parquet file or directory per table in a data directory."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from strongroom.model.sources import EXPORTED_TABLES, SourceTable

Exports = dict[SourceTable, DataFrame]

DEFAULT_BATCH_BYTES = 64 * 2**30

# By default Spark ignores files over a week older than the newest one, such as restored files.
_UNLIMITED_FILE_AGE = "365000d"


def _ddl(table: SourceTable) -> str:
    return (
        table.ddl() if table.is_entity else f"{table.serial_id} bigint, {table.ddl()}"
    )


def _get_export_path(data_dir: str, table: SourceTable) -> str:
    if table.export is None:
        raise ValueError(f"{table.name} is not exported")
    return f"{data_dir}/{table.export}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: SourceTable) -> DataFrame:
    """Read a table's export. Tables with a non-unique key have a leading serial ID column."""
    return spark.read.schema(_ddl(table)).parquet(_get_export_path(data_dir, table))


def read_exports(
    spark: SparkSession, data_dir: str, tables: Iterable[SourceTable] = EXPORTED_TABLES
) -> Exports:
    return {table: read_export(spark, data_dir, table) for table in tables}


def stream_parquet(
    spark: SparkSession, path: str, ddl: str, batch_bytes: int
) -> DataFrame:
    """Stream a Parquet file or directory, reading files up to ``batch_bytes`` per micro-batch."""
    # The streaming file source rejects a path to a single file, but accepts a glob matching it.
    glob_pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(ddl).parquet(glob_pattern)


def stream_export(
    spark: SparkSession,
    data_dir: str,
    table: SourceTable,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    return stream_parquet(
        spark, _get_export_path(data_dir, table), _ddl(table), batch_bytes
    )
