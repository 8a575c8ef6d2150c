"""Helpers for processing labelled micro-batches with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.session import scratch_scope
from tillhouse.sources import Warehouse


def foreach_batch_writer(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that calls `process_batch(batch_df, label)` for each micro-batch.

    A replayed batch gets the same label. The checkpoint is stored in the warehouse because it is
    only valid together with those tables. Scratch data is deleted as soon as each batch finishes.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, f"{name}-{batch_id}")

    checkpoint_path = f"{warehouse.location}/stream_checkpoints/{name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(run_batch)


def catch_up(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
