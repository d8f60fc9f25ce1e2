"""Pipeline for deliveries in the legacy seven-column layout, from source files to separate silver and gold tables."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.bronze.lines import read_lines
from erario.bronze.load import load_deliveries
from erario.bronze.stage import header_names
from erario.functions.times import wall_clock
from erario.plans.steps import RowCounts, StepStatus, run_chain
from erario.schemas import (
    LEGACY_LAYOUT,
    LEGACY_LOADED_AT,
    LEGACY_MONTH,
    LEGACY_UPDATED_AT,
)
from erario.silver.legacy import clean_legacy, aggregate_monthly_totals
from erario.sources.deliveries import DeliverySource, join_file_metadata, strip_bom
from erario.warehouse import LOAD_NO, Warehouse


def run_legacy_steps(
    warehouse: Warehouse, deliveries: DeliverySource, run_time: datetime
) -> Iterator[StepStatus]:
    """Run the incremental load, clean and aggregate steps in order, yielding each step's status.

    This layout has no agency code to merge on, so the silver table is append-only. The pipeline has its
    own ingestion ledger, so it can share a landing folder with the nightly pipeline.
    """
    jobs = {
        "legacy_load": lambda: load_deliveries(
            warehouse.legacy, deliveries, run_time, _read_legacy_files
        ),
        "legacy_clean": lambda: _clean(warehouse, run_time),
        "legacy_aggregate": lambda: _aggregate(warehouse, run_time),
    }
    return run_chain(warehouse, jobs)


def _read_legacy_files(lines: DataFrame) -> DataFrame:
    """Read only the files whose header exactly matches the seven legacy columns."""
    headers = lines.filter(F.col("line_no") == 1)
    files = headers.filter(
        header_names(strip_bom("line")) == F.lit(list(LEGACY_LAYOUT.fields))
    ).select("file_id")
    return read_lines(join_file_metadata(lines, files), LEGACY_LAYOUT)


def _clean(warehouse: Warehouse, run_time: datetime) -> RowCounts:
    """Parse new loads into silver. Rows with an unparseable month count as rejected and stay only in bronze."""
    silver = warehouse.legacy.silver
    changes = warehouse.legacy.raw.changes_unseen_by(silver)
    if changes is None:
        return RowCounts()
    cleaned = clean_legacy(changes.rows, "file_id", LOAD_NO).withColumn(
        LEGACY_LOADED_AT, wall_clock(run_time)
    )
    rows_inserted = silver.read(
        changes.partitions,
        silver.replace(cleaned, changes.partitions, marks=changes.marks),
    ).count()
    return RowCounts(
        rows_inserted=rows_inserted, rows_rejected=changes.rows.count() - rows_inserted
    )


def _aggregate(warehouse: Warehouse, run_time: datetime) -> RowCounts:
    """Recompute totals for months with new rows; all existing groups in those months count as updated."""
    silver = warehouse.legacy.silver
    gold = warehouse.legacy.gold
    changes = silver.changes_unseen_by(gold)
    if changes is None:
        return RowCounts()
    months = gold.partitions_of(changes.rows)
    counts = F.count("*").alias("n_rows"), F.count("file_id").alias("n_from_files")
    totals = aggregate_monthly_totals(
        silver.read().filter(F.col(LEGACY_MONTH).isin(months)), *counts
    )
    groups_before = gold.read(months).count()
    gold.replace(
        totals.withColumn(LEGACY_UPDATED_AT, wall_clock(run_time)),
        months,
        marks=changes.marks,
    )
    return RowCounts(
        rows_inserted=gold.read(months).count() - groups_before,
        rows_updated=groups_before,
    )
