"""Load CSV records into typed tables. Rows track their source record, so reruns are idempotent."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from strongroom.ingest.validate import (
    FOLDER,
    RECORD_ID,
    find_duplicates,
    validate_records,
    get_typed_rows,
)
from strongroom.model.sources import TABLES, SourceTable
from strongroom.operators.frames import union_all
from strongroom.operators.skew import join_dimension
from strongroom.session import run_concurrently
from strongroom.sources.csv_files import read_named_csv_files
from strongroom.storage.append_only import AppendOnlyTable
from strongroom.storage.published import PublishedTable
from strongroom.storage.scratch import materialize, staged, tidy

_RECORD_DDL = "file_name string, record_no bigint"
_REJECTED_COLUMNS = (*RECORD_ID, "reason", "column_name", "record_text")


@dataclass(frozen=True)
class SourceStore:
    """A directory with one typed table per source table, plus a table of rejected records."""

    spark: SparkSession
    path: str

    def table(self, table: SourceTable) -> AppendOnlyTable:
        ddl = f"{_RECORD_DDL}, {table.ddl()}"
        key_columns = table.key if table.is_entity else RECORD_ID
        return AppendOnlyTable(
            self.spark, f"{self.path}/{table.name}", ddl, key_columns
        )

    @property
    def rejected(self) -> AppendOnlyTable:
        ddl = f"{_RECORD_DDL}, reason string, column_name string, record_text string"
        return AppendOnlyTable(
            self.spark, f"{self.path}/rejected_records", ddl, RECORD_ID
        )

    @property
    def rejected_lines(self) -> AppendOnlyTable:
        """Line ranges of the records rejected by :func:`load_named_files`."""
        ddl = f"{_RECORD_DDL}, first_line bigint, last_line bigint, reason string"
        return AppendOnlyTable(
            self.spark, f"{self.path}/rejected_lines", ddl, RECORD_ID
        )


@contextmanager
def _validate_batch(
    store: SourceStore,
    records: DataFrame,
    tables: Sequence[SourceTable],
    load_time: datetime | None = None,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse the batch once and yield all validation results and the invalid records with reasons."""
    with staged(
        validate_records(records, tables, load_time), "source_table"
    ) as validated:
        invalid = validated.filter("reason IS NOT NULL").selectExpr(*_REJECTED_COLUMNS)
        if entities := [table for table in tables if table.is_entity]:
            existing = {
                t: store.table(t).read() for t in entities if store.table(t).exists()
            }
            duplicates = validated.join(
                find_duplicates(validated, entities, existing), list(RECORD_ID)
            )
            invalid = invalid.union(
                duplicates.selectExpr(
                    *RECORD_ID, "'duplicate'", "repeats", "record_text"
                )
            )
        with staged(invalid) as staged_invalid:
            yield validated, staged_invalid


def seed_table(store: SourceStore, table: SourceTable, export: DataFrame) -> None:
    """Seed an entity table from its export, with null ``file_name`` and ``record_no``."""
    null_record_id = (
        "CAST(NULL AS STRING) AS file_name",
        "CAST(NULL AS BIGINT) AS record_no",
    )
    store.table(table).insert(export.selectExpr(*null_record_id, *table.columns))


def dry_run_load(store: SourceStore, records: DataFrame) -> DataFrame:
    """Validate without loading, and overwrite the previous dry run's report of invalid records."""
    report_table = PublishedTable(store.spark, f"{store.path}/records_to_repair")
    with _validate_batch(store, records, TABLES) as (_, invalid):
        return report_table.replace(invalid).read()


def load_records(
    store: SourceStore,
    records: DataFrame,
    table: SourceTable,
    load_time: datetime | None = None,
) -> None:
    """Load one table's directory, rejecting individual invalid records rather than whole files.

    If ``load_time`` is set, null fields get the source's defaults. Existing rows are never updated.
    """
    table_records = records.filter(
        f"startswith(file_name, '{table.name}') AND {FOLDER} = '{table.name}'"
    )
    with _validate_batch(store, table_records, [table], load_time) as (
        validated,
        invalid,
    ):
        valid_rows = get_typed_rows(validated, table).join(
            invalid, list(RECORD_ID), "left_anti"
        )
        run_concurrently(
            store.spark,
            [
                partial(store.table(table).insert, valid_rows),
                partial(store.rejected.insert, invalid),
            ],
        )


def _build_file_report(validated: DataFrame, invalid: DataFrame) -> DataFrame:
    record_flags = validated.selectExpr("file_name", "record_no != 0 AS is_record")
    return (
        union_all([record_flags, invalid.select("file_name", "reason")])
        .groupBy("file_name", expr(f"{FOLDER} AS source_table"))
        .agg(
            expr("count_if(is_record) AS records"), expr("count(reason) AS bad_records")
        )
        .selectExpr("*", "bad_records = 0 AS loaded")
        .selectExpr("*", "IF(loaded, records, 0) AS loaded_rows")
    )


def _load_valid_files(
    store: SourceStore, validated: DataFrame, invalid: DataFrame
) -> DataFrame:
    report = materialize(_build_file_report(validated, invalid))
    rejected_files = report.filter("NOT loaded").select("file_name")
    accepted = join_dimension(
        validated, rejected_files, "file_name", "left_anti", salt_by="record_no"
    )

    def load_table(table: SourceTable) -> None:
        store.table(table).insert(get_typed_rows(accepted, table))

    tasks = [partial(load_table, table) for table in TABLES]
    run_concurrently(store.spark, [*tasks, partial(store.rejected.insert, invalid)])
    return report


def load_files(store: SourceStore, records: DataFrame) -> DataFrame:
    """Load each file only if all its records are valid, and return one status row per file."""
    with _validate_batch(store, records, TABLES) as (validated, invalid):
        return _load_valid_files(store, validated, invalid)


@tidy
def load_named_files(store: SourceStore, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Load each file, given as a ``(path, table)`` pair, only if all its records are valid.

    Return one row per record with its line range, rejection ``reason`` if any, and ``loaded`` flag.
    """
    records = read_named_csv_files(store.spark, pairs)
    with _validate_batch(store, records, TABLES) as (validated, invalid):
        report = _load_valid_files(store, validated, invalid)
        line_ranges = records.filter("record_no != 0").drop("record_text")
        record_results = materialize(
            line_ranges.join(invalid.select(*RECORD_ID, "reason"), [*RECORD_ID], "left")
        )
    store.rejected_lines.insert(record_results.filter("reason IS NOT NULL"))
    return join_dimension(
        record_results, report.select("file_name", "loaded"), "file_name"
    )
