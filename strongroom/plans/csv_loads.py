"""Jobs that load pending CSV files into typed source tables.

Records are read from the files under ``csv_dir`` if given, and otherwise from the data directory.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.ingest.load import (
    SourceStore,
    load_files,
    load_records,
    dry_run_load,
    seed_table,
)
from strongroom.model.sources import ORDERS, SHIPMENTS, USERS
from strongroom.plans.calendar import CSV_LOAD_TIME
from strongroom.sources.csv_files import read_csv_files, read_csv_records
from strongroom.sources.exports import read_export
from strongroom.storage.scratch import resolve_output_dir


def _read_records(spark: SparkSession, data_dir: str, csv_dir: str | None) -> DataFrame:
    return (
        read_csv_files(spark, csv_dir) if csv_dir else read_csv_records(spark, data_dir)
    )


def csv_bulk_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the files for all twelve tables, each all-or-nothing, and return a load report."""
    store = SourceStore(spark, resolve_output_dir(spark, out_dir))
    return load_files(store, _read_records(spark, data_dir, csv_dir))


def csv_rejected_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """List every record that a load would reject, with the reason, so the files can be fixed."""
    store = SourceStore(spark, resolve_output_dir(spark, out_dir))
    return dry_run_load(store, _read_records(spark, data_dir, csv_dir))


def csv_load_orders_with_defaults(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    load_time: datetime = CSV_LOAD_TIME,
) -> DataFrame:
    """Load the valid order records, filling null fields with the source's column defaults."""
    store = SourceStore(spark, resolve_output_dir(spark, out_dir))
    load_records(store, _read_records(spark, data_dir, csv_dir), ORDERS, load_time)
    return store.table(ORDERS).read()


def csv_load_shipments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the shipment records that satisfy the range, destination and uniqueness constraints."""
    store = SourceStore(spark, resolve_output_dir(spark, out_dir))
    load_records(store, _read_records(spark, data_dir, csv_dir), SHIPMENTS)
    return store.table(SHIPMENTS).read()


def csv_insert_new_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Seed users from the export, insert CSV users with new ids, and return the full table."""
    store = SourceStore(spark, resolve_output_dir(spark, out_dir))
    seed_table(store, USERS, read_export(spark, data_dir, USERS))
    load_records(store, _read_records(spark, data_dir, csv_dir), USERS)
    origin_expr = "IF(file_name IS NULL, 'existing', 'inserted') AS origin"
    return store.table(USERS).read().selectExpr(*USERS.columns, origin_expr)
