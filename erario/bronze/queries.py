"""Bronze layer jobs that read tables from a data directory. All writes go to a sandbox warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.bronze import profile, records, stage
from erario.bronze.load import load_deliveries
from erario.bronze.repair import read_repaired_lines
from erario.schemas import CODE, CURRENT_LAYOUT, MONTH_TEXT, PAID, SOURCE_FILE
from erario.sources import inputs
from erario.sources.deliveries import (
    DeliveryTable,
    compute_fingerprints,
    deduplicate_deliveries,
    split_numbered_lines,
)
from erario.warehouse import Warehouse


def stage_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged deliveries with their size, checksum and status (new, replaced or repeat)."""
    return stage.build_manifest(inputs.DELIVERIES.read(spark, data_dir))


def stage_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each delivery's header differs from the nine expected columns."""
    return stage.detect_header_drift(inputs.DELIVERIES.read(spark, data_dir))


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries into an empty raw table and return its rows."""
    return (
        _load_warehouse(spark, data_dir)
        .raw.read()
        .select("file_id", SOURCE_FILE, *CURRENT_LAYOUT.fields)
    )


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries and return the quarantined lines with their file, line number and rejection reason."""
    return (
        _load_warehouse(spark, data_dir)
        .rejected_lines.read()
        .select("file_id", "line_no", "reason", "raw_line")
    )


def stage_format_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries with per-file format detection and return the valid lines with the repairs applied."""
    deliveries = inputs.DELIVERIES.read(spark, data_dir)
    deduplicated = deliveries.join(
        deduplicate_deliveries(compute_fingerprints(deliveries)), "file_id", "left_semi"
    )
    lines = split_numbered_lines(
        deduplicated.select("file_id", F.col("arquivo").alias(SOURCE_FILE), "conteudo")
    )
    stored = Warehouse.sandbox(spark).store(
        "repaired_lines", read_repaired_lines(lines)
    )
    valid_lines = stored.filter(F.col("reason").isNull())
    return valid_lines.select(
        "file_id", "line_no", SOURCE_FILE, *CURRENT_LAYOUT.fields, "repairs"
    )


def bronze_variant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each line as a VARIANT record, then extract its month, code and amount paid."""
    deliveries = inputs.DELIVERIES.read(spark, data_dir)
    raw_records = Warehouse.sandbox(spark).store(
        "raw_records", records.parse_line_records(deliveries)
    )
    return records.extract_record_fields(raw_records, [MONTH_TEXT, CODE, PAID])


def bronze_variant_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON records in the current or legacy layout into typed rows."""
    return records.parse_typed_records(inputs.BRONZE_JSON.read(spark, data_dir))


def bronze_variant_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types of the JSON records, including when each was first and last seen."""
    return records.key_profile(inputs.BRONZE_JSON.read(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the raw table per load day."""
    return profile.column_profile(inputs.BRONZE.read(spark, data_dir))


def parse_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct month string in the raw table in both lenient and strict mode."""
    return profile.profile_month_formats(inputs.BRONZE.read(spark, data_dir))


def amount_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw amounts that cleaning converts to null, inflates or rounds."""
    return profile.amount_issues(inputs.BRONZE.read(spark, data_dir))


def _load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.sandbox(spark)
    load_deliveries(
        warehouse,
        DeliveryTable(inputs.DELIVERIES.read(spark, data_dir)),
        datetime.now(),
    )
    return warehouse
