"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, struct
from pyspark.sql.types import StructType

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
    )
    return spark.sql(f"SELECT {null_exprs} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by SQL sort expressions such as ``load_date DESC``.

    Spark applies the limit on both sides of the shuffle, so each task shuffles only one row per
    key regardless of how many it reads.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return df.selectExpr("*", f"{rank} AS _rank").filter("_rank = 1").drop("_rank")


def filter_by_values(
    df: DataFrame, column: str, allowed_values: DataFrame
) -> DataFrame:
    """Keep the rows whose ``column`` value appears in a single-column DataFrame.

    The values are collected to the driver so that the filter can be pushed down to the scan. Use
    this only for a column with at most a few thousand distinct values, such as a date.
    """
    values = (
        allowed_values.toDF("value")
        .distinct()
        .selectExpr("STRING(value)")
        .dropna()
        .collect()
    )
    in_list = ", ".join(
        f"CAST('{value}' AS {allowed_values.dtypes[0][1]})" for (value,) in values
    )
    return df.filter(f"{column} IN ({in_list})" if values else "false")


def select_evaluated_once(
    df: DataFrame, columns: Sequence[str], expressions: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and the aliased SQL ``expressions``, evaluating each expression once.

    The optimizer inlines a column's definition into every filter on it, which repeats any parsing
    it involves. It cannot inline the output of a generator.
    """
    return df.selectExpr(*columns, f"inline(array(struct({', '.join(expressions)})))")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _underutilizes_cores(df: DataFrame) -> bool:
    return (
        not df.isStreaming
        and estimate_size_bytes(df) < _get_default_parallelism(df) * _MIN_SPLIT_BYTES
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition the input only if it is too small to give each core a split.

    Uses round-robin partitioning, because hashing would send all duplicates of a row to one task.
    """
    return (
        df.repartition(_get_default_parallelism(df)) if _underutilizes_cores(df) else df
    )


def repartition_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Colocate the rows of each output partition, so it is written as a few well-sized files.

    Rebalancing splits a large partition across several tasks. For a small table, however, it would
    send all partitions to a single task, whose runtime would be dominated by opening files.
    """
    if _underutilizes_cores(df):
        return df.repartition(_get_default_parallelism(df), *partition_by)
    return df.hint("rebalance", *partition_by)


def deduplicate_for_write(
    df: DataFrame, partition_by: Sequence[str], spread_by: str, part_rows: int = 100_000
) -> DataFrame:
    """Repartition like :func:`repartition_for_write`, deduplicating in the same shuffle and sort.

    Rebalancing could send duplicates to different tasks, so large partitions are instead split into
    buckets of about ``part_rows`` rows by a hash of ``spread_by``. The input is counted first, so
    it should be materialized.
    """
    bucket_counts = df.groupBy(*partition_by).agg(
        expr(f"ceil(count(*) / {part_rows}) AS _parts")
    )
    large_partitions = bucket_counts.filter("_parts > 1").select(
        struct(*partition_by).alias("_folder"), "_parts"
    )
    bucketed = (
        df.withColumn("_folder", struct(*partition_by))
        .join(broadcast(large_partitions), "_folder", "left")
        .selectExpr(*df.columns, f"pmod(hash({spread_by}), nvl(_parts, 1)) AS _part")
    )
    parallelism = [_get_default_parallelism(df)] if _underutilizes_cores(df) else []
    columns = list(dict.fromkeys([*partition_by, "_part", spread_by, *df.columns]))
    return get_first_row_per_key(
        bucketed.repartition(*parallelism, *partition_by, "_part"), columns, ["_part"]
    ).drop("_part")
