"""SparkSession setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

_DEFAULT_SPARK_CONF = {
    "spark.app.name": "strongroom",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A load generates more classes than the default cache size (100), forcing per-batch recompiles.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a mart's few hundred date partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # The defaults for these two only improve diagnostics and make every plan slower to build.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. The jobs themselves work in any session."""
    builder = SparkSession.builder.config(
        map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small jobs use cores that large ones leave idle.

    Waits for all tasks to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
