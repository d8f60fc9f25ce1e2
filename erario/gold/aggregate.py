"""Compute the monthly aggregate and keep the gold table up to date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.columns import all_not_null
from erario.functions.measures import percentage_or_zero, total
from erario.functions.times import wall_clock
from erario.operators.lookup import join_lookup
from erario.operators.merge import (
    ACTION,
    DELETED,
    INSERTED,
    UNCHANGED,
    UNMATCHED,
    UPDATED,
    MergeCounts,
    MergeRule,
    differs,
    incoming,
    plan_merge,
    upsert,
)
from erario.schemas import (
    BODY_COUNT,
    CODE,
    GOLD_METRICS,
    GOLD_KEY,
    GOLD_LOADED_AT,
    GOLD_UPDATED_AT,
    MONTH,
    CARRY_OVER_RATIO,
    EXECUTION_RATE,
    SILVER_UPDATED_AT,
    AMOUNT_TO_TOTAL_COLUMN,
)
from erario.session import materialize_with_size
from erario.sources.table import NULL_PARTITION
from erario.warehouse import Warehouse

SOURCE_COLUMNS = (*GOLD_KEY, CODE, *AMOUNT_TO_TOTAL_COLUMN)

# A row is updated only if its paid or committed total changed; ``find_stale_rows`` reports the changes this misses.
GOLD_RULE = MergeRule(
    keys=GOLD_KEY,
    updated=GOLD_METRICS,
    compared=("total_pago", "total_empenhado"),
    inserted_at=GOLD_LOADED_AT,
    updated_at=GOLD_UPDATED_AT,
)
EXACT_GOLD_RULE = GOLD_RULE.noticing(GOLD_METRICS)


def amount_totals() -> list[Column]:
    return [
        total(amount).alias(name) for amount, name in AMOUNT_TO_TOTAL_COLUMN.items()
    ]


def monthly_aggregate(
    silver: DataFrame, extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute the five totals, execution rate, carry-over ratio and government body count per month and ministry.

    Both ratios are 0 unless their denominator is positive. ``extra_aggs`` adds further aggregations.
    The distinct body count is computed separately: in the same aggregation, it would shuffle the sums once
    per row instead of once per group. Spark prunes the count from the plan of any view that does not use it.
    """
    extra_aggs = extra_aggs or {}
    grouped = silver.filter(all_not_null(*GOLD_KEY)).groupBy(*GOLD_KEY)
    totals = grouped.agg(
        *amount_totals(),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    body_counts = grouped.agg(F.count_distinct(CODE).alias(BODY_COUNT))
    ratios = {
        EXECUTION_RATE: percentage_or_zero("total_pago", "total_empenhado"),
        CARRY_OVER_RATIO: percentage_or_zero("total_restos_inscritos", "total_pago"),
    }
    return (
        totals.withColumns(ratios)
        .join(body_counts, list(GOLD_KEY), "left")
        .select(*GOLD_KEY, *GOLD_METRICS, *extra_aggs)
    )


def merge_aggregate(
    warehouse: Warehouse,
    silver: DataFrame,
    run_time: datetime,
    rule: MergeRule = GOLD_RULE,
) -> MergeCounts:
    """Aggregate ``silver`` and upsert the result into the gold table."""
    return upsert(warehouse.gold, monthly_aggregate(silver), rule, run_time)


def refresh_gold(
    warehouse: Warehouse, run_time: datetime, *, exact: bool = False
) -> MergeCounts:
    """Aggregate and upsert the silver month partitions that were rewritten since the last refresh.

    With ``exact``, a change in any metric triggers an update, and groups with no remaining silver rows are deleted.
    """
    changes = warehouse.silver.changes_unseen_by(warehouse.gold)
    if changes is None:
        return MergeCounts()
    months = [
        date.fromisoformat(partition)
        for partition in changes.partitions
        if exact and partition != NULL_PARTITION
    ]
    rule = EXACT_GOLD_RULE if exact else GOLD_RULE
    updates = monthly_aggregate(changes.rows)
    return upsert(
        warehouse.gold,
        updates,
        rule,
        run_time,
        complete_for=months,
        marks=changes.marks,
    )


def changed_since(since: datetime) -> Column:
    """Match silver rows inserted or updated at or after ``since``. Rows with a null timestamp count as changed."""
    updated_at = F.col(SILVER_UPDATED_AT)
    return updated_at.isNull() | (updated_at >= wall_clock(since))


def aggregate_changed_groups(silver: DataFrame, since: datetime) -> DataFrame:
    """Aggregate only the (month, ministry) groups with changed rows, counting those rows in ``changed_rows``.

    Intended for an external silver table, where changes can only be detected from update timestamps.
    The number of affected months is small, so they are collected and used to filter the scan.
    """
    changed_rows = silver.filter(changed_since(since) & all_not_null(*GOLD_KEY))
    changed_keys = materialize_with_size(changed_rows.select(*GOLD_KEY).distinct())
    months = [month for (month,) in changed_keys.select(MONTH).distinct().collect()]
    group_rows = join_lookup(
        silver.filter(F.col(MONTH).isin(months)), changed_keys, GOLD_KEY, "left_semi"
    )
    return monthly_aggregate(
        group_rows, {"changed_rows": F.count_if(changed_since(since))}
    )


def merge_changed_groups(
    warehouse: Warehouse, groups: DataFrame, run_time: datetime
) -> MergeCounts:
    """Upsert ``aggregate_changed_groups`` output, comparing all metrics since the groups are known to have changed."""
    return upsert(warehouse.gold, groups, EXACT_GOLD_RULE, run_time)


def last_action(run_time: datetime) -> Column:
    """Return the action applied to a gold row by the run at ``run_time``: 'inserted', 'updated' or 'kept'."""
    run_ts = wall_clock(run_time)
    return (
        F.when(F.col(GOLD_LOADED_AT) == run_ts, INSERTED)
        .when(F.col(GOLD_UPDATED_AT) == run_ts, UPDATED)
        .otherwise("kept")
    )


def run_outcome(before: DataFrame, after: DataFrame, run_time: datetime) -> DataFrame:
    """Return current metrics and ``last_action`` for each group in either snapshot; metrics are null if 'deleted'."""
    deleted_groups = (
        before.select(*GOLD_KEY)
        .join(after, list(GOLD_KEY), "left_anti")
        .withColumn(ACTION, F.lit(DELETED))
    )
    current_groups = after.select(
        *GOLD_KEY, *GOLD_METRICS, last_action(run_time).alias(ACTION)
    )
    return current_groups.unionByName(deleted_groups, allowMissingColumns=True)


def summarize_load(gold: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row with gold's row count, latest timestamps and insert/update counts for the run at ``run_time``."""
    return gold.agg(
        F.count("*").alias("row_count"),
        F.max(GOLD_LOADED_AT).alias("newest_load"),
        F.max(GOLD_UPDATED_AT).alias("newest_update"),
        *(
            F.count_if(last_action(run_time) == action).alias(f"rows_{action}")
            for action in (INSERTED, UPDATED)
        ),
    )


def find_stale_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the gold rows that would remain out of date after upserting ``source`` into ``target``.

    An 'orphan' has no remaining silver rows. A 'stale' row is skipped although the metrics in ``stale_columns`` differ.
    """
    stale_columns = F.concat_ws(
        ",", *(F.when(differs(name), name) for name in GOLD_METRICS)
    )
    is_orphan = F.col(ACTION) == UNMATCHED
    is_stale = (F.col(ACTION) == UNCHANGED) & (stale_columns != "")
    return (
        plan_merge(target, source, GOLD_RULE)
        .filter(is_orphan | is_stale)
        .select(
            *GOLD_KEY,
            F.when(is_orphan, "orphan").otherwise("stale").alias("problem"),
            F.when(~is_orphan, stale_columns).alias("stale_columns"),
            F.col("total_restos_inscritos").alias("stored_restos_inscritos"),
            F.col(incoming("total_restos_inscritos")).alias("fresh_restos_inscritos"),
            F.col(CARRY_OVER_RATIO).alias("stored_proporcao_pct"),
            F.col(incoming(CARRY_OVER_RATIO)).alias("fresh_proporcao_pct"),
        )
    )
