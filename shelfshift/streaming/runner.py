"""Structured Streaming runner that processes warehouse files with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfshift.scratch import scratch_scope
from shelfshift.sources.warehouse import Warehouse
from shelfshift.storage import Location


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size and trigger settings for a stream.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all new files.
        poll_seconds: Trigger interval for a long-running stream. By default, process available files and stop.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


def consume(
    warehouse: Warehouse,
    table_name: str,
    state_dir: Location,
    batch_handler: Callable[[DataFrame, str], None],
    options: StreamOptions,
) -> None:
    """Call ``batch_handler(rows, batch_name)`` for each micro-batch of the table's files not yet checkpointed."""

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(rows, f"batch-{batch_id}")

    writer = warehouse.stream(
        table_name, options.files_per_batch
    ).writeStream.foreachBatch(run_batch)
    if options.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.poll_seconds} seconds")
    query = writer.option(
        "checkpointLocation", (state_dir / "_checkpoint").path
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
