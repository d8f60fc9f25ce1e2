"""Backfill missed daily loads into silver in one batch, with the same result and log as merging them sequentially.

After a key's first load day, all its target rows hold the amounts of that day's latest record. Each later day therefore
only needs comparing with the previous one, so the whole backfill takes one join and one rewrite of the table.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.measures import as_total, total_or_zero
from erario.operators.latest import latest_per_key
from erario.operators.lookup import join_lookup
from erario.operators.merge import (
    ACTION,
    UNCHANGED,
    UPDATED,
    commit_merge_plan,
    figures,
    has_hot_key,
    incoming,
    plan_merge,
    materialize_merge_plan,
)
from erario.plans.steps import RowCounts
from erario.schemas import (
    AMOUNT_COLUMNS,
    BODY_TEXT,
    BUSINESS_KEY,
    MINISTRY_TEXT,
    PAID,
    RAW_LOADED_AT,
    ROW_ID,
    SOURCE_FILE,
)
from erario.session import run_concurrently, materialize_with_size
from erario.silver.clean import has_business_key, filter_valid_rows, parse_values
from erario.silver.upsert import (
    SILVER_MERGE_RULE,
    quarantine_invalid_rows,
    exclude_withdrawn_rows,
)
from erario.warehouse import LOAD_DAY, LOAD_NO, Warehouse

_KEY = list(BUSINESS_KEY)
_COUNT_COLUMNS = ("rows_inserted", "rows_updated", "rows_rejected")


def run_backfill(warehouse: Warehouse, run_time: datetime) -> RowCounts:
    """Merge unprocessed raw rows, with later load days taking precedence, and log each day to ``backfill_log``.

    The quarantine and the log are written first, to run-specific partitions. The silver table is committed
    last, so retrying an interrupted run reprocesses the same rows and overwrites its partial output.
    """
    snapshot = warehouse.silver.snapshot()
    pending_changes = warehouse.raw.changes_unseen_by(warehouse.silver)
    if pending_changes is None:
        return RowCounts()
    raw_df = exclude_withdrawn_rows(warehouse, pending_changes.rows).withColumn(
        LOAD_DAY, F.col(RAW_LOADED_AT).cast("date")
    )
    _, daily_latest_df = run_concurrently(
        warehouse.spark,
        [
            lambda: quarantine_invalid_rows(warehouse, pending_changes),
            lambda: _latest_per_key_and_day(raw_df),
        ],
    )
    partitions = warehouse.silver.partitions_of(daily_latest_df)
    target_df = warehouse.silver.read_with_places(partitions, snapshot)
    log_partitions = [str(snapshot.version)]

    log_df = _build_daily_log(
        raw_df,
        _compute_daily_merge_stats(target_df, daily_latest_df),
        warehouse.silver.read(at=snapshot),
    )
    warehouse.backfill_log.replace(
        log_df.withColumn(LOAD_NO, F.lit(snapshot.version)), log_partitions
    )
    merge_plan = materialize_merge_plan(
        warehouse.silver,
        _get_final_changes(target_df, daily_latest_df),
        SILVER_MERGE_RULE,
        run_time,
    )
    commit_merge_plan(
        warehouse.silver, merge_plan, partitions, snapshot, pending_changes.marks
    )
    return RowCounts(
        *warehouse.backfill_log.read(log_partitions)
        .agg(*(F.zeroifnull(F.sum(name)) for name in _COUNT_COLUMNS))
        .first()
    )


def _latest_per_key_and_day(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid row per key and load day.

    ``restates`` flags whether the amounts changed since the key's previous load day, and is null on its first.
    """
    valid_df = filter_valid_rows(raw_df).select(
        *_KEY, LOAD_DAY, ROW_ID, MINISTRY_TEXT, BODY_TEXT, *AMOUNT_COLUMNS, SOURCE_FILE
    )
    daily_latest_df = parse_values(latest_per_key(valid_df, [*_KEY, LOAD_DAY], ROW_ID))
    key_window = Window.partitionBy(_KEY).orderBy(LOAD_DAY)
    return materialize_with_size(
        daily_latest_df.select(
            *_KEY,
            LOAD_DAY,
            *SILVER_MERGE_RULE.updated,
            (
                figures(AMOUNT_COLUMNS)
                != F.lag(figures(AMOUNT_COLUMNS)).over(key_window)
            ).alias("restates"),
            F.zeroifnull(F.lag(PAID).over(key_window)).alias("paid_before"),
        )
    )


def _compute_daily_merge_stats(
    target_df: DataFrame, daily_latest_df: DataFrame
) -> DataFrame:
    """Compute the deduplicated, inserted and updated row counts and the change in total paid for each load day."""
    is_first_day = F.col("restates").isNull()
    paid = F.zeroifnull(PAID)
    first_amounts_df = daily_latest_df.filter(is_first_day).select(
        *_KEY, figures(AMOUNT_COLUMNS).alias("offered")
    )
    target_by_key = join_lookup(target_df, first_amounts_df, _KEY).groupBy(_KEY)
    key_stats_df = target_by_key.agg(
        F.count("*").alias("copies"),
        F.count_if(figures(AMOUNT_COLUMNS) != F.col("offered")).alias("differing"),
        total_or_zero(PAID).alias("stored_paid"),
    )
    rows_per_key = F.coalesce("copies", F.lit(1))
    updated_count = (
        F.when(is_first_day, F.zeroifnull("differing"))
        .when(F.col("restates"), rows_per_key)
        .otherwise(0)
    )
    previous_paid = F.when(is_first_day, F.zeroifnull("stored_paid")).otherwise(
        rows_per_key * F.col("paid_before")
    )
    return (
        daily_latest_df.join(key_stats_df, _KEY, "left")
        .groupBy(LOAD_DAY)
        .agg(
            F.count("*").alias("winners"),
            F.count_if(is_first_day & F.col("copies").isNull()).alias("rows_inserted"),
            F.sum(updated_count).alias("rows_updated"),
            total_or_zero(
                as_total(rows_per_key * paid) - as_total(previous_paid)
            ).alias("paid_change"),
        )
    )


def _build_daily_log(
    raw_df: DataFrame, merge_stats_df: DataFrame, snapshot_df: DataFrame
) -> DataFrame:
    rows_before, paid_before = snapshot_df.agg(
        F.count("*"), total_or_zero(PAID)
    ).first()
    daily_counts_df = raw_df.groupBy(LOAD_DAY).agg(
        F.count("*").alias("rows_read"),
        F.count_if(~has_business_key()).alias("rows_rejected"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy(LOAD_DAY)
    return (
        daily_counts_df.join(merge_stats_df, LOAD_DAY, "left")
        .fillna(0)
        .withColumns(
            {
                "rows_superseded": F.col("rows_read")
                - F.col("rows_rejected")
                - F.col("winners"),
                "table_rows": rows_before
                + F.sum("rows_inserted").over(cumulative_window),
                "total_pago": as_total(F.lit(paid_before))
                + as_total(F.sum("paid_change").over(cumulative_window)),
            }
        )
    )


def _get_final_changes(target_df: DataFrame, daily_latest_df: DataFrame) -> DataFrame:
    """Plan the merge of each key's latest amount change. Reverting to the target amounts still counts as an update."""
    last_changes_df = latest_per_key(
        daily_latest_df.filter(~F.col("restates").eqNullSafe(False)), _KEY, LOAD_DAY
    )
    rule = replace(SILVER_MERGE_RULE, updated=(*SILVER_MERGE_RULE.updated, "restates"))
    plan_df = plan_merge(
        target_df, last_changes_df, rule, hot_keys=has_hot_key(target_df, rule)
    )
    is_reverted = (F.col(ACTION) == UNCHANGED) & F.col(incoming("restates"))
    return plan_df.withColumn(
        ACTION, F.when(is_reverted, UPDATED).otherwise(F.col(ACTION))
    )
