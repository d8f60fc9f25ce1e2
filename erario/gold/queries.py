"""Gold layer jobs that read their input tables from a data directory. All writes go to a sandbox warehouse."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.times import wall_clock
from erario.gold import aggregate, monthly
from erario.plans.steps import run_step
from erario.quality.integrity import reconcile_monthly_payments
from erario.schemas import GOLD_METRICS, GOLD_KEY, SILVER_LOADED_AT
from erario.session import run_concurrently, materialize
from erario.silver.upsert import compute_merged_silver
from erario.sources import inputs
from erario.warehouse import Warehouse

MID_YEAR = datetime(2025, 7, 1)
MID_YEAR_RUN = datetime(2025, 7, 1, 2)
NEW_YEAR = datetime(2026, 1, 1)
LATEST_RUN = datetime(2026, 2, 1, 2)


def gold_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and indicators per month and ministry from the full silver table."""
    return aggregate.monthly_aggregate(inputs.SILVER.read(spark, data_dir))


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the aggregate of rows loaded by mid-2025, then the full aggregate, and return the gold table."""
    warehouse = Warehouse.sandbox(spark)
    silver_df = inputs.SILVER.read(spark, data_dir)
    _run_gold_refresh(warehouse, _loaded_by_mid_year(silver_df), MID_YEAR_RUN)
    return _run_gold_refresh(warehouse, silver_df, LATEST_RUN)


def gold_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the gold table after each of three runs. The third repeats the second to check idempotency."""
    warehouse = Warehouse.sandbox(spark)
    silver_df = inputs.SILVER.read(spark, data_dir)
    runs = (
        (_loaded_by_mid_year(silver_df), MID_YEAR_RUN),
        (silver_df, LATEST_RUN),
        (silver_df, LATEST_RUN + timedelta(days=1)),
    )
    audit_dfs = [
        aggregate.summarize_load(
            _run_gold_refresh(warehouse, source_df, run_time), run_time
        ).select(F.lit(run_no).alias("run_no"), "*")
        for run_no, (source_df, run_time) in enumerate(runs, start=1)
    ]
    return reduce(DataFrame.union, audit_dfs)


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly payments with the mid-2025 gold table, reporting those with no key or missing from gold."""
    silver_df = inputs.SILVER.read(spark, data_dir)
    gold_df = _run_gold_refresh(
        Warehouse.sandbox(spark), _loaded_by_mid_year(silver_df), MID_YEAR_RUN
    )
    return reconcile_monthly_payments(silver_df, gold_df)


def gold_delta_refresh(
    spark: SparkSession, data_dir: str, last_refresh: datetime = NEW_YEAR
) -> DataFrame:
    """Incrementally refresh the groups with rows changed since ``last_refresh`` and return their gold rows.

    The table is seeded from the unchanged rows, since nothing else is known about its state at the last refresh.
    """
    warehouse = Warehouse.sandbox(spark)
    silver_df = inputs.SILVER.read(spark, data_dir)
    unchanged_df = silver_df.filter(~aggregate.changed_since(last_refresh))
    _, refreshed_df = run_concurrently(
        spark,
        [
            lambda: aggregate.merge_aggregate(warehouse, unchanged_df, last_refresh),
            lambda: materialize(
                aggregate.aggregate_changed_groups(silver_df, last_refresh)
            ),
        ],
    )
    run_step(
        warehouse,
        "aggregate",
        partial(aggregate.merge_changed_groups, warehouse, refreshed_df, LATEST_RUN),
    )
    gold_df = warehouse.gold.read().join(
        refreshed_df.select(*GOLD_KEY, "changed_rows"), list(GOLD_KEY)
    )
    return gold_df.select(*GOLD_KEY, *GOLD_METRICS, "changed_rows")


def gold_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows that would be left stale after merging bronze into silver and upserting the aggregate."""
    silver_df = inputs.SILVER.read(spark, data_dir)
    merged_df = compute_merged_silver(
        silver_df, inputs.BRONZE.read(spark, data_dir), datetime.now()
    )
    recomputed_df = aggregate.monthly_aggregate(
        materialize(merged_df.select(*aggregate.SOURCE_COLUMNS))
    )
    return aggregate.find_stale_rows(
        aggregate.monthly_aggregate(silver_df), recomputed_df
    )


def gold_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ministries by amount paid within each month."""
    return monthly.monthly_ranking(gold_aggregate(spark, data_dir))


def gold_restos_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the months in which a ministry's carry-over exceeds 30 percent of the amount paid."""
    return monthly.carry_over_flags(gold_aggregate(spark, data_dir))


def gold_efficiency_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ministry's monthly execution rate as high, medium, low or no data."""
    return monthly.efficiency_classes(gold_aggregate(spark, data_dir))


def gold_cross_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a ministry has both low execution and high carry-over."""
    return monthly.cross_alerts(gold_aggregate(spark, data_dir))


def alerts_by_level(
    spark: SparkSession, data_dir: str, level: str = "CRITICO"
) -> DataFrame:
    """Return the ranked work list of cross alerts at the given level."""
    return monthly.alert_work_list(gold_aggregate(spark, data_dir), level)


def gold_monthly_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ministry's monthly execution rate and its month-over-month change."""
    return monthly.monthly_evolution(gold_aggregate(spark, data_dir))


def gold_top_five_recent(
    spark: SparkSession, data_dir: str, today: date = NEW_YEAR.date()
) -> DataFrame:
    """Return the top five ministries by amount paid since three months before ``today``."""
    return monthly.top_recent_payers(gold_aggregate(spark, data_dir), today)


def _loaded_by_mid_year(silver_df: DataFrame) -> DataFrame:
    return silver_df.filter(F.col(SILVER_LOADED_AT) < wall_clock(MID_YEAR))


def _run_gold_refresh(
    warehouse: Warehouse, silver_df: DataFrame, run_time: datetime
) -> DataFrame:
    run_step(
        warehouse,
        "aggregate",
        partial(aggregate.merge_aggregate, warehouse, silver_df, run_time),
    )
    return warehouse.gold.read()
