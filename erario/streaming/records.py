"""Ingest semi-structured records exactly once from a source that may send duplicates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from erario.schemas import BRONZE_JSON, RECORD_ID
from erario.session import cached
from erario.sources.table import Snapshot, StoredTable
from erario.streaming.batches import LAST_BATCH, create_batch_writer, is_batch_applied
from erario.warehouse import PARTITION_BY_LOAD, LOAD_NO, Warehouse

LANDED_RECORDS_SCHEMA = StructType([*BRONZE_JSON, StructField(LOAD_NO, LongType())])

# Number of partitions at one level that are compacted into a single partition at the next.
FAN_IN = 8


def landed_records(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("landed_records", LANDED_RECORDS_SCHEMA, PARTITION_BY_LOAD)


def land_records(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Append records to ``landed_records``, deduplicating by id against the table's full history.

    Duplicates can arrive arbitrarily late, so ids never expire. They are looked up in the table
    itself rather than duplicated in a state store.
    Each batch checks only the partitions whose id range overlaps its own. Tiered compaction keeps the
    partition count logarithmic in the number of batches.
    """
    return create_batch_writer(
        warehouse, "records", records, partial(land_batch, landed_records(warehouse))
    )


def land_batch(table: StoredTable, batch: DataFrame, batch_id: int) -> None:
    snapshot = table.snapshot()
    if is_batch_applied(batch_id, snapshot):
        return
    target_partition, partitions_to_compact = _plan_compaction(batch_id + 1, snapshot)
    with cached(batch.distinct()) as incoming_df:
        min_id, max_id = incoming_df.agg(F.min(RECORD_ID), F.max(RECORD_ID)).first()
        # Unlike a direct anti join, this lets Spark broadcast a small batch instead of shuffling every stored id.
        duplicates_df = read_records_in_range(table, snapshot, min_id, max_id).join(
            incoming_df, RECORD_ID, "left_semi"
        )
        output_df = incoming_df.join(duplicates_df, RECORD_ID, "left_anti").unionByName(
            table.read(partitions_to_compact, snapshot).drop(LOAD_NO)
        )
        id_bounds = [bound for bound in (min_id, max_id) if bound is not None] + [
            bound for p in partitions_to_compact for bound in _get_id_range(snapshot, p)
        ]
        marks = {
            LAST_BATCH: batch_id,
            f"low_{target_partition}": min(id_bounds, default=0),
            f"high_{target_partition}": max(id_bounds, default=0),
        }
        table.replace(
            output_df.withColumn(LOAD_NO, F.lit(target_partition)),
            [*partitions_to_compact, str(target_partition)],
            after=snapshot,
            marks=marks,
        )


def read_records_in_range(
    table: StoredTable, at: Snapshot, min_id: int | None, max_id: int | None
) -> DataFrame:
    """Read records with ids from ``min_id`` to ``max_id`` inclusive. Returns no rows if the bounds are None."""
    id_ranges = (
        {}
        if min_id is None
        else {partition: _get_id_range(at, partition) for partition in at.folders}
    )
    overlapping = [
        partition
        for partition, (lower, upper) in id_ranges.items()
        if lower <= max_id and min_id <= upper
    ]
    return table.read(overlapping, at).filter(F.col(RECORD_ID).between(min_id, max_id))


def _get_id_range(snapshot: Snapshot, partition: str) -> tuple[int, int]:
    return snapshot.marks[f"low_{partition}"], snapshot.marks[f"high_{partition}"]


def _plan_compaction(batch_count: int, snapshot: Snapshot) -> tuple[int, list[str]]:
    """Return the partition for the count's lowest non-zero base-FAN_IN digit, and the lower-level ones to compact into it."""
    level = 0
    while batch_count % FAN_IN == 0:
        batch_count, level = batch_count // FAN_IN, level + 1
    return level * FAN_IN + batch_count % FAN_IN, [
        partition for partition in snapshot.folders if int(partition) < level * FAN_IN
    ]
