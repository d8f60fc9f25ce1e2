"""Write streaming micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from erario.session import cached
from erario.sources.table import Snapshot, StoredTable
from erario.warehouse import Warehouse

LAST_BATCH = "last_batch"


def create_batch_writer(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` on each micro-batch and checkpoints under the warehouse root.

    Set a trigger and start it, or pass it to ``run_available_now``.
    """
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def is_batch_applied(batch_id: int, snapshot: Snapshot) -> bool:
    """Return whether this batch is already committed, which can happen when Spark replays it after a crash."""
    last_batch_id = snapshot.marks.get(LAST_BATCH, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"batch {batch_id} reached a table that is at batch {last_batch_id}; was its checkpoint lost?"
        )
    return batch_id == last_batch_id


def merge_batch_summary(
    table: StoredTable,
    summary_df: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch's ``summary_df``, which has one row per key, into a table with the same schema and grain.

    ``combine`` aggregates to one row per key. The table is the stream's only state, so state store size
    limits do not apply, and only the partitions affected by the batch are read and rewritten.
    """
    snapshot = table.snapshot()
    if is_batch_applied(batch_id, snapshot):
        return
    marks = {LAST_BATCH: batch_id}
    if not snapshot.folders:
        table.replace(summary_df, after=snapshot, marks=marks)
        return
    with cached(summary_df):
        partitions = table.partitions_of(summary_df)
        table.replace(
            combine(summary_df.unionByName(table.read(partitions, snapshot))),
            partitions,
            after=snapshot,
            marks=marks,
        )
