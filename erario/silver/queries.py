"""Silver layer jobs. Inputs are read from a data directory, and any writes go to a sandbox warehouse."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.times import wall_clock
from erario.operators.merge import AmbiguousMergeError, upsert
from erario.plans.steps import run_step
from erario.schemas import LEGACY_LOADED_AT, LEGACY_UPDATED_AT
from erario.session import cached, run_concurrently, create_small_dataframe
from erario.silver import changes, clean, legacy
from erario.silver.upsert import SILVER_MERGE_RULE, merge_raw_rows
from erario.sources import inputs
from erario.warehouse import Warehouse

MERGE_TIME = datetime(2026, 4, 16, 2)
FIRST_MONTH_WITH_CODES = date(2022, 1, 1)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw rows, trimmed and parsed."""
    return clean.clean_rows(inputs.BRONZE.read(spark, data_dir))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw rows whose business key is missing or malformed."""
    return Warehouse.sandbox(spark).store(
        "rejected_rows", clean.rejected_rows(inputs.BRONZE.read(spark, data_dir))
    )


def bronze_to_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = MERGE_TIME
) -> DataFrame:
    """Upsert the raw rows into a sandbox copy of the silver table and return the whole table."""
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    run_step(
        warehouse,
        "clean",
        lambda: merge_raw_rows(
            warehouse, inputs.BRONZE.read(spark, data_dir), run_time
        ),
    )
    return warehouse.silver.read()


def merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw rows twice and count each run's actions per month; the second run is a no-op."""
    warehouse = _create_warehouse_with_silver(spark, data_dir)

    def run_merge(run_no: int, source_df: DataFrame) -> DataFrame:
        counts = upsert(warehouse.silver, source_df, SILVER_MERGE_RULE, MERGE_TIME)
        return changes.count_actions_per_month(counts, warehouse.silver.read()).select(
            F.lit(run_no).alias("run_no"), "*"
        )

    with cached(
        clean.get_latest_rows(inputs.BRONZE.read(spark, data_dir))
    ) as latest_df:
        return run_merge(1, latest_df).unionByName(run_merge(2, latest_df))


def merge_error_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw rows with and without deduplication into separate copies of the silver table.

    An ambiguous merge is reported as an error status instead of raising.
    """

    def try_merge(source_name: str, latest_only: bool) -> tuple:
        warehouse = _create_warehouse_with_silver(spark, data_dir)
        raw_df = inputs.BRONZE.read(spark, data_dir)
        merge = partial(
            merge_raw_rows, warehouse, raw_df, MERGE_TIME, latest_only=latest_only
        )
        result = run_step(warehouse, "clean", merge, raise_errors=False)
        if result.error and not isinstance(result.error, AmbiguousMergeError):
            raise result.error
        ambiguous_count = result.error.ambiguous_rows if result.error else 0
        row_count = warehouse.silver.read().count()
        return (
            source_name,
            result.status,
            ambiguous_count,
            result.rows_inserted,
            result.rows_updated,
            row_count,
            result.message,
        )

    return create_small_dataframe(
        spark,
        run_concurrently(
            spark,
            [
                partial(try_merge, "all_rows", False),
                partial(try_merge, "latest_only", True),
            ],
        ),
        "source string, status string, ambiguous_rows long, rows_inserted long, rows_updated long, "
        "table_rows long, message string",
    )


def merge_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate business keys in the raw table."""
    return changes.find_duplicate_keys(
        inputs.SILVER.read(spark, data_dir), inputs.BRONZE.read(spark, data_dir)
    )


def merge_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections that the upsert ignores because it compares only amounts."""
    return changes.find_ignored_corrections(
        inputs.SILVER.read(spark, data_dir), inputs.BRONZE.read(spark, data_dir)
    )


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the upsert's change feed: inserts, plus before and after images of updates."""
    change_feed_df = changes.build_change_feed(
        inputs.SILVER.read(spark, data_dir), inputs.BRONZE.read(spark, data_dir)
    )
    return Warehouse.sandbox(spark).store("silver_changes", change_feed_df)


def silver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each government body's monthly amounts."""
    return Warehouse.sandbox(spark).store(
        "silver_history", changes.history(inputs.BRONZE.read(spark, data_dir))
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much restatements changed each ministry's monthly payments."""
    return changes.compute_restatement_impact(inputs.BRONZE.read(spark, data_dir))


def file_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's row counts and payments by outcome."""
    return changes.reconcile_files(inputs.BRONZE.read(spark, data_dir))


def legacy_bronze_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned legacy rows with a load timestamp, and return them without it."""
    clean_df = legacy.clean_legacy(inputs.BRONZE_LEGACY.read(spark, data_dir))
    timestamped_df = clean_df.withColumn(LEGACY_LOADED_AT, wall_clock(datetime.now()))
    return (
        Warehouse.sandbox(spark)
        .store("silver_legacy", timestamped_df)
        .select(clean_df.columns)
    )


def legacy_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy totals per month and ministry with an update timestamp, and return them without it."""
    totals_df = legacy.aggregate_monthly_totals(
        legacy.clean_legacy(inputs.BRONZE_LEGACY.read(spark, data_dir))
    )
    timestamped_df = totals_df.withColumn(LEGACY_UPDATED_AT, wall_clock(datetime.now()))
    return (
        Warehouse.sandbox(spark)
        .store("gold_legacy", timestamped_df)
        .select(totals_df.columns)
    )


def legacy_code_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the body code for each legacy (ministry, body) name pair."""
    return legacy.backfill_codes(
        inputs.BRONZE_LEGACY.read(spark, data_dir), inputs.SILVER.read(spark, data_dir)
    )


def legacy_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each misspelled legacy body name to the closest name in the silver table."""
    return legacy.fuzzy_match_names(
        inputs.BRONZE_LEGACY.read(spark, data_dir), inputs.SILVER.read(spark, data_dir)
    )


def full_history_totals(
    spark: SparkSession, data_dir: str, switch: date = FIRST_MONTH_WITH_CODES
) -> DataFrame:
    """Return yearly totals per ministry across the legacy and current schemas, with ``switch`` as the cutover date."""
    legacy_df = inputs.BRONZE_LEGACY.read(spark, data_dir)
    silver_df = inputs.SILVER.read(spark, data_dir)
    return legacy.build_yearly_history(legacy_df, silver_df, switch)


def _create_warehouse_with_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.sandbox(spark)
    warehouse.import_silver(inputs.SILVER.read(spark, data_dir))
    return warehouse
