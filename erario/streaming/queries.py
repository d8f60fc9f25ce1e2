"""Run the streaming jobs over all available input in a data folder, writing to a sandbox warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.schemas import BRONZE_JSON, SOURCE_FILE, BUSINESS_COLUMNS
from erario.sources import inputs
from erario.streaming import alerts, monitors, records, statements
from erario.streaming.batches import run_available_now
from erario.warehouse import Warehouse


def stream_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries as a stream and return the silver table with the latest row per key."""
    warehouse = Warehouse.sandbox(spark)
    run_available_now(
        statements.ingest_deliveries(
            warehouse, inputs.DELIVERIES.stream(spark, data_dir)
        )
    )
    return warehouse.silver.read().select(*BUSINESS_COLUMNS, SOURCE_FILE)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows and return the latest statement per agency and month, with its delivery count."""
    warehouse = Warehouse.sandbox(spark)
    run_available_now(
        statements.keep_statements(warehouse, inputs.BRONZE.stream(spark, data_dir))
    )
    return statements.live_statements(warehouse).read()


def stream_gold_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per ministry, updated incrementally as restated rows replace earlier ones."""
    warehouse = Warehouse.sandbox(spark)
    run_available_now(
        statements.keep_statements(
            warehouse, inputs.BRONZE.stream(spark, data_dir), with_totals=True
        )
    )
    return statements.live_totals(warehouse).read()


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows and return the carry-over alerts raised, each marked open or cleared."""
    warehouse = Warehouse.sandbox(spark)
    run_available_now(
        alerts.watch_alerts(warehouse, inputs.BRONZE.stream(spark, data_dir))
    )
    return alerts.raised_alerts(warehouse)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rows and return data quality metrics per load day."""
    warehouse = Warehouse.sandbox(spark)
    run_available_now(
        monitors.watch_load_quality(warehouse, inputs.BRONZE.stream(spark, data_dir))
    )
    return monitors.load_quality(warehouse).read()


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ministry's delivery sessions, with the preceding gap classified by the freshness thresholds."""
    warehouse = Warehouse.sandbox(spark)
    run_available_now(
        monitors.watch_delivery_stretches(
            warehouse, inputs.BRONZE.stream(spark, data_dir)
        )
    )
    return monitors.delivery_stretches(warehouse).read()


def stream_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the semi-structured records and return them deduplicated."""
    warehouse = Warehouse.sandbox(spark)
    run_available_now(
        records.land_records(warehouse, inputs.BRONZE_JSON.stream(spark, data_dir))
    )
    return records.landed_records(warehouse).read().select(BRONZE_JSON.names)
