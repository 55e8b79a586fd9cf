"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

Writing to Parquet truncates lineage in a way that survives executor loss. It also gives the
optimizer accurate size statistics and enables column pruning in downstream reads.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from strongroom.storage import files

# Writers and readers buffer a whole row group in memory, and it cannot be split across tasks.
ROW_GROUP_BYTES = 16 * 2**20

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("tidying", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strongroom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch path for a one-off run's tables."""
    return out_dir.rstrip("/") if out_dir else new_scratch_path(spark, "warehouse")


def _write_and_read_back(
    rows: DataFrame, path: str, *partition_by: str, plain: Sequence[str] = ()
) -> DataFrame:
    writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES)
    for column in plain:
        writer.option(f"parquet.enable.dictionary#{column}", False)
        writer.option(f"parquet.column.statistics.enabled#{column}", False)
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    The files are retained because lazily evaluated results depend on them, unless this is called
    within a function decorated with :func:`tidy`.
    """
    if cleanup_stack := _CLEANUP_STACK.get():
        return cleanup_stack.enter_context(staged(rows))
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "step"))


@contextmanager
def staged(
    rows: DataFrame, *partition_by: str, plain: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staging directory when the context exits.

    Dictionary encoding and statistics, which are slow to build for strings, are disabled for the
    ``plain`` columns.
    """
    staging_dir = new_scratch_path(rows.sparkSession, "stage")
    try:
        yield _write_and_read_back(rows, staging_dir, *partition_by, plain=plain)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(rows.sparkSession, staging_dir)
        fs.delete(hadoop_path, True)


def tidy(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result, then delete its materialized intermediates."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ExitStack() as cleanup_stack:
            token = _CLEANUP_STACK.set(cleanup_stack)
            try:
                result_df = build(*args, **kwargs)
            finally:
                _CLEANUP_STACK.reset(token)
            return materialize(result_df)

    return wrapper
