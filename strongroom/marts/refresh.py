"""Write-audit-publish for marts: new rows become visible only after a key uniqueness check."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.keys import mart_id
from strongroom.storage.published import PublishedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mart:
    """A date-partitioned table whose consumers rely on the date and ``ids`` as its unique key."""

    name: str
    date_column: str
    ids: tuple[str, ...]

    def table(self, spark: SparkSession, base_path: str) -> PublishedTable:
        return PublishedTable(spark, f"{base_path}/{self.name}", self.date_column)


def refresh_mart(
    mart: Mart, df: DataFrame, base_path: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Overwrite the whole mart, or only the given date partitions of an already published mart.

    The rows are written once, as a draft. If it has duplicate keys, an error is logged and the
    published mart is left unchanged. The draft rows are returned either way for inspection.
    """
    table = mart.table(df.sparkSession, base_path)
    draft = table.draft(df)
    df = table.read(draft)
    if (
        duplicate_key := df.groupBy(mart.date_column, *mart.ids)
        .count()
        .filter("count > 1")
        .first()
    ):
        logger.error(
            "%s is not published, because its key repeats: %s",
            mart.name,
            duplicate_key.asDict(),
        )
    elif dates is None:
        table.publish(draft)
    elif table.exists():
        table.publish_dates(draft, dates)
    return df


def read_or_build_mart(
    mart: Mart, spark: SparkSession, base_path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the mart, building and publishing it first if it does not exist."""
    table = mart.table(spark, base_path)
    return table.read() if table.exists() else refresh_mart(mart, build(), base_path)


def refresh_date_range(
    mart: Mart,
    existing_df: DataFrame,
    new_df: DataFrame,
    base_path: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Overwrite an inclusive date range and return the full mart with a ``refreshed`` flag.

    If the refresh is not published, return the rows the mart would have contained.
    """
    table = mart.table(new_df.sparkSession, base_path)
    previous_release = table.release_number()
    dates = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    new_df = refresh_mart(mart, new_df, base_path, dates)

    is_refreshed = (
        f"{mart.date_column} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    )
    is_published = table.release_number() > previous_release
    mart_df = (
        table.read()
        if is_published
        else existing_df.filter(f"NOT ({is_refreshed})").union(new_df)
    )
    return mart_df.selectExpr("*", f"{is_refreshed} AS refreshed")


def find_id_collisions(source_values: DataFrame) -> DataFrame:
    """Return distinct ``(id_kind, source_text)`` rows whose mart IDs collide within an ID kind."""
    return (
        source_values.distinct()
        .selectExpr("*", f"{mart_id('source_text')} AS mart_id")
        .selectExpr("*", "count(*) OVER (PARTITION BY id_kind, mart_id) AS text_count")
        .filter("text_count > 1")
    )
