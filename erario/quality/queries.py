"""Entry points that run the quality checks on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.gold.aggregate import monthly_aggregate
from erario.gold.monthly import MONTHLY_VIEWS
from erario.quality import integrity, suites
from erario.quality.freshness import freshness, summarize_loads
from erario.quality.rules import failing_rows, count_invalid_values
from erario.reports.definitions import REPORTS
from erario.reports.ministries import budget_execution
from erario.reports.publish import publish
from erario.schemas import (
    BODY_COUNT,
    CODE,
    COMMITTED,
    MINISTRY,
    MONTH,
    PAID,
    RAW_LOADED_AT,
    SILVER_LOADED_AT,
    SOURCE_FILE,
)
from erario.session import materialize
from erario.sources import inputs
from erario.warehouse import Warehouse

FRESHNESS_CHECK_TIMES = (
    datetime(2026, 2, 1, 3, 0, 0),
    datetime(2026, 2, 1, 3, 0, 1),
    datetime(2026, 2, 2, 3, 0, 0),
    datetime(2026, 2, 2, 3, 0, 1),
)


def dq_silver_suite(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Run the silver table's test suite and return the result of each test.

    If any test fails, log an error or, with ``strict``, raise ``QualityError``.
    """
    report = suites.check_silver(inputs.SILVER.read(spark, data_dir))
    report.signal_failure(strict=strict)
    return report.to_frame(spark).drop("model")


def dq_report_suite(
    spark: SparkSession,
    data_dir: str,
    models: Iterable[str] = MONTHLY_VIEWS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run the monthly views' test suites and return the result of each test.

    If any test fails, log an error or, with ``strict``, raise ``QualityError``.
    """
    silver = inputs.SILVER.read(spark, data_dir)
    report = suites.check_monthly_views(
        materialize(monthly_aggregate(silver).drop(BODY_COUNT)), silver, models
    )
    report.signal_failure(strict=strict)
    return report.to_frame(spark).drop("rows_checked")


def dq_dashboard_suite(
    spark: SparkSession,
    data_dir: str,
    reports: Iterable[str] = REPORTS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish the dashboard reports, validate the published tables and return the result of each test.

    If any test fails, log an error or, with ``strict``, raise ``QualityError``.
    """
    silver = inputs.SILVER.read(spark, data_dir)
    report = suites.check_reports(
        publish(Warehouse.sandbox(spark), silver, reports), silver
    )
    report.signal_failure(strict=strict)
    return report.to_frame(spark)


def dq_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows that fail each test, with their source file."""
    audit_columns = (
        CODE,
        MONTH,
        MINISTRY,
        COMMITTED,
        PAID,
        SILVER_LOADED_AT,
        SOURCE_FILE,
    )
    return failing_rows(
        inputs.SILVER.read(spark, data_dir).select(*audit_columns), suites.SILVER_RULES
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each grade in the execution report that is not a documented efficiency class."""
    return count_invalid_values(
        budget_execution(inputs.SILVER.read(spark, data_dir)), suites.EFFICIENCY_LABELS
    )


def dq_freshness(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Check the silver table's freshness: 'warn' after 25 hours without a load, 'error' after 49."""
    return freshness(inputs.SILVER.read(spark, data_dir), moments)


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ministries and agency codes that are in bronze but missing from silver."""
    return integrity.find_raw_orphan_values(
        inputs.BRONZE.read(spark, data_dir), inputs.SILVER.read(spark, data_dir)
    )


def dq_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate business keys (agency and month) in the silver table."""
    return integrity.find_duplicate_silver_keys(inputs.SILVER.read(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each agency's monthly reporting."""
    return integrity.find_missing_months(inputs.SILVER.read(spark, data_dir))


def ministry_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name variants that split a ministry's totals, each with the most frequent spelling."""
    return integrity.find_name_variants(inputs.SILVER.read(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and the earliest and latest load times of the bronze and silver tables."""
    layers = (
        (inputs.BRONZE, RAW_LOADED_AT),
        (inputs.BRONZE_JSON, RAW_LOADED_AT),
        (inputs.SILVER, SILVER_LOADED_AT),
    )
    summaries = [
        summarize_loads(table.read(spark, data_dir), loaded_at).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, loaded_at in layers
    ]
    return reduce(DataFrame.union, summaries)
