"""Streaming jobs that maintain each government body's latest statement and the monthly totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructType

from erario.bronze.load import load_deliveries
from erario.functions.columns import all_not_null
from erario.gold.aggregate import amount_totals
from erario.operators.latest import latest_per_key
from erario.schemas import (
    BODY_COUNT,
    BUSINESS_KEY,
    GOLD,
    GOLD_KEY,
    MINISTRY,
    ROW_ID,
    SOURCE_FILE,
    BUSINESS_COLUMN_TYPES,
    AMOUNT_TO_TOTAL_COLUMN,
    struct_of,
)
from erario.session import new_scratch_path
from erario.silver.clean import get_latest_rows
from erario.silver.upsert import SILVER_MERGE_RULE, refresh_silver
from erario.sources.deliveries import DeliverySource, DeliveryTable, LandingFolder
from erario.sources.table import StoredTable
from erario.streaming.batches import create_batch_writer, merge_batch_summary
from erario.warehouse import PARTITION_BY_MONTH, Warehouse

DELIVERY_COUNT = "n_deliveries"
LIVE_STATEMENTS_SCHEMA = struct_of(
    {
        **BUSINESS_COLUMN_TYPES,
        ROW_ID: LongType(),
        SOURCE_FILE: StringType(),
        DELIVERY_COUNT: LongType(),
    }
)
LIVE_TOTALS_SCHEMA = StructType(
    [GOLD[name] for name in (*GOLD_KEY, *AMOUNT_TO_TOTAL_COLUMN.values(), BODY_COUNT)]
)

# Always apply the latest row per key, even if only a name or the source file changed.
LAST_WRITE_WINS_RULE = SILVER_MERGE_RULE.noticing(SILVER_MERGE_RULE.updated)


def live_statements(warehouse: Warehouse) -> StoredTable:
    return warehouse.table(
        "live_statements", LIVE_STATEMENTS_SCHEMA, PARTITION_BY_MONTH
    )


def live_totals(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("live_totals", LIVE_TOTALS_SCHEMA, PARTITION_BY_MONTH)


def ingest_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataStreamWriter:
    """Load a stream of deliveries into the raw and quarantine tables, then upsert the rows into silver.

    Both steps skip data they have already processed, so replaying a micro-batch is idempotent.
    """
    return create_batch_writer(
        warehouse,
        "deliveries",
        deliveries,
        lambda batch_df, _: _ingest(warehouse, DeliveryTable(batch_df)),
    )


def watch_folder(warehouse: Warehouse, landing: LandingFolder) -> DataStreamWriter:
    """Poll a landing folder and ingest its files as ``ingest_deliveries`` does.

    Spark's file source processes each path once and would miss overwritten files. A rate source is used
    only to trigger micro-batches, and each one checks the warehouse's ingestion log to find new files.
    """
    trigger_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return trigger_df.writeStream.foreachBatch(
        lambda *_: _ingest(warehouse, landing)
    ).option("checkpointLocation", new_scratch_path(warehouse.spark))


def keep_statements(
    warehouse: Warehouse, raw: DataFrame, *, with_totals: bool = False
) -> DataStreamWriter:
    """Upsert the row with the highest ID per key into ``live_statements``, regardless of arrival order.

    If ``with_totals`` is set, also refresh ``live_totals`` after each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_summary(
            live_statements(warehouse),
            get_latest_rows(batch_df, count_as=DELIVERY_COUNT),
            batch_id,
            _get_latest_statements,
        )
        if with_totals:
            refresh_totals(warehouse)

    return create_batch_writer(warehouse, "statements", raw, process_batch)


def refresh_totals(warehouse: Warehouse) -> None:
    """Recompute totals for changed month partitions, dropping ministries with no bodies left in that month."""
    totals_table = live_totals(warehouse)
    if changes := live_statements(warehouse).changes_unseen_by(totals_table):
        grouped = changes.rows.filter(all_not_null(MINISTRY)).groupBy(*GOLD_KEY)
        totals_df = grouped.agg(*amount_totals(), F.count("*").alias(BODY_COUNT))
        totals_table.replace(totals_df, changes.partitions, marks=changes.marks)


def _ingest(warehouse: Warehouse, deliveries: DeliverySource) -> None:
    now = datetime.now()
    load_deliveries(warehouse, deliveries, now)
    refresh_silver(warehouse, now, LAST_WRITE_WINS_RULE)


def _get_latest_statements(statements: DataFrame) -> DataFrame:
    latest_df = latest_per_key(
        statements, BUSINESS_KEY, ROW_ID, F.sum(DELIVERY_COUNT).alias("all_deliveries")
    )
    return latest_df.withColumn(DELIVERY_COUNT, F.col("all_deliveries"))
