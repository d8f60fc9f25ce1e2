"""Report queries over the tables in a data directory. Reports are published to a sandbox warehouse."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.measures import total_or_zero
from erario.gold.aggregate import refresh_gold
from erario.reports import layers
from erario.reports.alerts import diff_alerts
from erario.reports.definitions import REPORTS
from erario.reports.ministries import STAGE_RATIOS, aggregate_monthly_stages
from erario.reports.publish import publish, validate_and_publish, screen
from erario.reports.scorecard import build_scorecard
from erario.schemas import MINISTRY, MONTH
from erario.session import run_concurrently, create_small_dataframe
from erario.silver.upsert import merge_raw_rows, compute_merged_silver
from erario.sources import inputs
from erario.sources.catalog import get_qualified_name
from erario.warehouse import Warehouse


def report_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ministries ranked by total paid, with their share of all payments and their execution rate."""
    return _publish_to_sandbox(spark, data_dir, "report_ranking")


def report_restos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ministries ranked by accumulated carry-over, with their fiscal risk."""
    return _publish_to_sandbox(spark, data_dir, "report_restos")


def report_execucao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each ministry's budget execution, graded by the mean of its monthly rates."""
    return _publish_to_sandbox(spark, data_dir, "report_execucao")


def report_alertas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an alert for each government body and month where carry-over exceeds 25% of the committed amount."""
    return _publish_to_sandbox(spark, data_dir, "report_alertas")


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four reports, republish to overwrite them, and return each table's row count and control total."""
    warehouse = Warehouse.sandbox(spark)
    silver = inputs.SILVER.read(spark, data_dir)
    publish(warehouse, silver)
    return reduce(
        DataFrame.union,
        (
            _compute_control_totals(name, df)
            for name, df in publish(warehouse, silver).items()
        ),
    )


def publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, gold and the monthly views, and read them from a new session before and after two merges."""
    warehouse = Warehouse.sandbox(spark)
    now = datetime.now()
    warehouse.import_silver(inputs.SILVER.read(spark, data_dir))

    def read_control_totals(
        reader_session: SparkSession, run_no: int, name: str
    ) -> tuple:
        df = reader_session.table(get_qualified_name(warehouse, name))
        return (
            run_no,
            name,
            *df.agg(F.count("*"), total_or_zero(layers.CONTROL_COLUMNS[name])).first(),
        )

    records = []
    for run_no in range(3):
        if run_no:
            merge_raw_rows(warehouse, inputs.BRONZE.read(spark, data_dir), now)
        refresh_gold(warehouse, now)
        layers.publish_layers(warehouse)
        reader_session = spark.newSession()
        records += run_concurrently(
            spark,
            [
                partial(read_control_totals, reader_session, run_no, name)
                for name in layers.CONTROL_COLUMNS
            ],
        )
    return create_small_dataframe(
        spark,
        records,
        "run_no int, object_name string, row_count long, control_total decimal(30,2)",
    )


def validated_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to release the ranking from the unfiltered silver table, then from the rows that pass the quality checks."""
    warehouse = Warehouse.sandbox(spark)
    silver = inputs.SILVER.read(spark, data_dir)
    report_name = "report_ranking"

    def attempt_release(candidate: str, df: DataFrame, quarantined_count: int) -> tuple:
        result = validate_and_publish(warehouse, df, [report_name])
        published_totals = (None, None)
        if result.published:
            published_totals = (
                _compute_control_totals(report_name, result.published[report_name])
                .drop("report")
                .first()
            )
        source_count = result.quality.outcomes[0].rows_checked
        return (
            candidate,
            source_count,
            quarantined_count,
            len(result.quality.failures),
            result.status,
            *published_totals,
        )

    unfiltered_result = attempt_release("stored", silver, 0)
    valid_df, quarantined_df = screen(warehouse, silver)
    return create_small_dataframe(
        spark,
        [
            unfiltered_result,
            attempt_release("screened", valid_df, quarantined_df.count()),
        ],
        "candidate string, source_rows long, quarantined_rows long, failed_tests int, status string, "
        "published_ministries long, published_total_pago decimal(30,2)",
    )


def ministry_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ministry with its metrics from all four reports."""
    return build_scorecard(inputs.SILVER.read(spark, data_dir))


def monthly_execution_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four ratios between spending stages per ministry and month."""
    return aggregate_monthly_stages(inputs.SILVER.read(spark, data_dir)).select(
        MINISTRY, MONTH, *STAGE_RATIOS
    )


def alert_changes_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that open, close or change severity when the bronze rows are merged into silver."""
    silver = inputs.SILVER.read(spark, data_dir)
    return diff_alerts(
        silver,
        compute_merged_silver(
            silver, inputs.BRONZE.read(spark, data_dir), datetime.now()
        ),
    )


def _publish_to_sandbox(
    spark: SparkSession, data_dir: str, report_name: str
) -> DataFrame:
    return publish(
        Warehouse.sandbox(spark), inputs.SILVER.read(spark, data_dir), [report_name]
    )[report_name]


def _compute_control_totals(report_name: str, report_df: DataFrame) -> DataFrame:
    return report_df.agg(
        F.lit(report_name).alias("report"),
        F.count("*").alias("row_count"),
        total_or_zero(REPORTS[report_name].control_column).alias("control_total"),
    )
