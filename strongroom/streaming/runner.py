"""Run streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

BatchWriter = Callable[[DataFrame, int], None]


def run_stream(
    stream: DataFrame,
    write_batch: BatchWriter,
    base_path: str,
    checkpoint_name: str,
    every: str | None = None,
) -> None:
    """Process all available input, or run until stopped if ``every`` is an interval like '1 minute'.

    The checkpoint is stored alongside the tables in ``base_path``, so a later call resumes from
    it. A batch that fails partway is replayed with the same batch ID, so ``write_batch`` must be
    idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{base_path}/checkpoints/{checkpoint_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
