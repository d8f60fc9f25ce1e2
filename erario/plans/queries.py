"""Run the nightly pipeline and its recovery drills on sandbox copies of the tables in a data directory."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.bronze.load import load_deliveries
from erario.functions.times import wall_clock
from erario.gold.aggregate import refresh_gold, run_outcome
from erario.plans.drills import PlannedStop, inject_commit_failure
from erario.plans.legacy import run_legacy_steps
from erario.plans.nightly import STEPS, run_nightly_steps, run_nightly
from erario.plans.rollback import roll_back_load
from erario.plans.steps import run_to_completion, run_step
from erario.schemas import LEGACY_UPDATED_AT
from erario.session import run_concurrently, create_small_dataframe
from erario.silver.backfill import run_backfill
from erario.silver.queries import MERGE_TIME
from erario.silver.upsert import refresh_silver
from erario.sources import inputs
from erario.sources.deliveries import DeliveryTable
from erario.sources.table import StoredTable
from erario.warehouse import LOAD_NO, Warehouse

FIRST_CUTOFF = datetime(2026, 5, 1)
BAD_LOAD_DATE = date(2026, 2, 16)


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once and return the gold table with the action applied to each row."""
    return _run_nightly_once(spark, data_dir, exact=False)


def nightly_run_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with merges that apply every difference; return each gold group with its merge action."""
    return _run_nightly_once(spark, data_dir, exact=True)


def legacy_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append legacy deliveries to the legacy bronze table, clean all rows, and return the resulting gold table."""
    warehouse = Warehouse.sandbox(spark)
    warehouse.import_legacy_raw(inputs.BRONZE_LEGACY.read(spark, data_dir))
    run_to_completion(
        run_legacy_steps(warehouse, _read_deliveries(spark, data_dir), datetime.now())
    )
    return warehouse.legacy.gold.read().drop(LEGACY_UPDATED_AT)


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the silver table with all missed nightly loads and return the log of each night's changes."""
    warehouse = _sandbox_with_imported_tables(spark, data_dir)
    run_step(warehouse, "backfill", lambda: run_backfill(warehouse, MERGE_TIME))
    return warehouse.backfill_log.read().drop(LOAD_NO)


def load_rollback(
    spark: SparkSession, data_dir: str, day: date = BAD_LOAD_DATE
) -> DataFrame:
    """Merge all bronze rows, roll back ``day``, and return the outcome per key whose selected row came from it."""
    warehouse = _sandbox_with_imported_tables(spark, data_dir)
    refresh_silver(warehouse, MERGE_TIME)
    refresh_gold(warehouse, MERGE_TIME)
    return roll_back_load(warehouse, day, MERGE_TIME)


def nightly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline three times, the first with a failing clean step; return each step's status and row counts."""
    warehouse = _sandbox_with_gold(spark, data_dir, datetime.now())
    deliveries = _read_deliveries(spark, data_dir)
    tables_by_step = dict(
        zip(STEPS, (warehouse.raw, warehouse.silver, warehouse.gold), strict=True)
    )
    count_rows = cache(_count_rows_at_version)
    records = []
    for attempt, target in enumerate(
        (inject_commit_failure(warehouse, "silver"), warehouse, warehouse), start=1
    ):
        for step in run_nightly_steps(target, deliveries, datetime.now()):
            if step.error and not isinstance(step.error, PlannedStop):
                raise step.error
            table_rows = count_rows(
                tables_by_step[step.step], tables_by_step[step.step].snapshot().version
            )
            records.append(
                (
                    attempt,
                    step.step,
                    step.status,
                    step.rows_inserted,
                    step.rows_updated,
                    table_rows,
                )
            )
    schema = "attempt int, step string, status string, rows_inserted long, rows_updated long, table_rows long"
    return create_small_dataframe(spark, records, schema)


def bronze_load_incremental(
    spark: SparkSession, data_dir: str, cut_off: datetime = FIRST_CUTOFF
) -> DataFrame:
    """Load files received before ``cut_off`` twice, then all files twice; the third run is interrupted and retried."""
    warehouse = Warehouse.sandbox(spark)
    all_deliveries = inputs.DELIVERIES.read(spark, data_dir)
    before_cutoff = F.col("recebido_em") < wall_clock(cut_off)
    early_count, total_count = all_deliveries.agg(
        F.count_if(before_cutoff), F.count("*")
    ).first()
    runs = [(DeliveryTable(all_deliveries.filter(before_cutoff)), early_count)] * 2 + [
        (DeliveryTable(all_deliveries), total_count)
    ] * 2
    count_rows = cache(_count_rows_at_version)
    records = []
    for run_no, (deliveries, files_seen) in enumerate(runs, start=1):
        if run_no == 3:
            with suppress(PlannedStop):
                load_deliveries(
                    inject_commit_failure(warehouse, "seen_deliveries"),
                    deliveries,
                    datetime.now(),
                )
        load = load_deliveries(warehouse, deliveries, datetime.now())
        table_rows = count_rows(warehouse.raw, warehouse.raw.snapshot().version)
        records.append(
            (
                run_no,
                files_seen,
                load.files_taken,
                load.rows_inserted,
                load.rows_rejected,
                table_rows,
            )
        )
    schema = "run_no int, files_seen long, files_taken long, rows_loaded long, rows_rejected long, table_rows long"
    return create_small_dataframe(spark, records, schema)


def _run_nightly_once(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    run_time = datetime.now()
    warehouse = _sandbox_with_gold(spark, data_dir, run_time)
    gold_before = warehouse.gold.read()
    run_nightly(warehouse, _read_deliveries(spark, data_dir), run_time, exact=exact)
    return run_outcome(gold_before, warehouse.gold.read(), run_time)


def _read_deliveries(spark: SparkSession, data_dir: str) -> DeliveryTable:
    return DeliveryTable(inputs.DELIVERIES.read(spark, data_dir))


def _count_rows_at_version(table: StoredTable, version: int) -> int:
    return table.read(at=table.snapshot(version)).count()


def _sandbox_with_gold(spark: SparkSession, data_dir: str, now: datetime) -> Warehouse:
    """Create a sandbox with copies of the bronze and silver tables, and a gold table aggregated from silver."""
    warehouse = _sandbox_with_imported_tables(spark, data_dir)
    refresh_gold(warehouse, now - timedelta(days=1))
    return warehouse


def _sandbox_with_imported_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.sandbox(spark)
    silver = inputs.SILVER.read(spark, data_dir)
    raw = inputs.BRONZE.read(spark, data_dir)
    run_concurrently(
        spark,
        [lambda: warehouse.import_silver(silver), lambda: warehouse.import_raw(raw)],
    )
    return warehouse
