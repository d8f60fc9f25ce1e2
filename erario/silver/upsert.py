"""Upsert cleaned rows into the silver table, keyed by body code and month."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.merge import (
    MergeCounts,
    MergeRule,
    plan_merge,
    build_merged_rows,
    upsert,
)
from erario.schemas import (
    AMOUNT_COLUMNS,
    BODY,
    BUSINESS_KEY,
    MINISTRY,
    ROW_ID,
    SILVER_LOADED_AT,
    SILVER_UPDATED_AT,
    SOURCE_FILE,
)
from erario.session import cached, materialize_with_size
from erario.silver.clean import clean_rows, get_latest_rows, rejected_rows
from erario.sources.table import Changes
from erario.warehouse import LOAD_NO, Warehouse

# Sentinel load number for quarantined rows that did not come from the raw table.
_NO_LOAD = -1

# A target row is updated only if an amount changed; name-only changes are ignored.
SILVER_MERGE_RULE = MergeRule(
    keys=BUSINESS_KEY,
    updated=(MINISTRY, BODY, *AMOUNT_COLUMNS, SOURCE_FILE),
    compared=AMOUNT_COLUMNS,
    inserted_at=SILVER_LOADED_AT,
    updated_at=SILVER_UPDATED_AT,
)
# Also applies name corrections and distinguishes null from zero.
EXACT_SILVER_MERGE_RULE = SILVER_MERGE_RULE.noticing((MINISTRY, BODY, *AMOUNT_COLUMNS))


def merge_raw_rows(
    warehouse: Warehouse,
    raw: DataFrame,
    run_time: datetime,
    *,
    latest_only: bool = True,
    rule: MergeRule = SILVER_MERGE_RULE,
) -> MergeCounts:
    """Clean ``raw`` and upsert it into the silver table. Rejected rows are quarantined and counted.

    By default the source is deduplicated to the latest row per key. With ``latest_only=False`` all valid
    rows are used, and the merge fails if multiple source rows would update the same target row.
    """
    raw = exclude_withdrawn_rows(warehouse, raw)
    partitions = [str(_NO_LOAD)]
    with cached(rejected_rows(raw).withColumn(LOAD_NO, F.lit(_NO_LOAD))) as rejected_df:
        warehouse.rejected_rows.replace(
            warehouse.rejected_rows.read(partitions).union(rejected_df).distinct(),
            partitions,
        )
        rejected_count = rejected_df.count()
    source_df = get_latest_rows(raw) if latest_only else clean_rows(raw)
    return replace(
        upsert(warehouse.silver, source_df, rule, run_time, unique_keys=latest_only),
        rows_rejected=rejected_count,
    )


def refresh_silver(
    warehouse: Warehouse, run_time: datetime, rule: MergeRule = SILVER_MERGE_RULE
) -> MergeCounts:
    """Incrementally merge unprocessed loads into the silver table and quarantine rejected rows.

    Later loads contain newer rows, so the result is the same as re-merging the whole raw table.
    """
    new_loads = warehouse.raw.changes_unseen_by(warehouse.silver)
    if new_loads is None:
        return MergeCounts()
    rejected_count = quarantine_invalid_rows(warehouse, new_loads)
    source_df = get_latest_rows(exclude_withdrawn_rows(warehouse, new_loads.rows))
    return replace(
        upsert(warehouse.silver, source_df, rule, run_time, marks=new_loads.marks),
        rows_rejected=rejected_count,
    )


def quarantine_invalid_rows(warehouse: Warehouse, loads: Changes) -> int:
    """Quarantine and count the rows in ``loads`` that have no valid business key.

    Each load overwrites its own partition, so reruns are idempotent.
    """
    snapshot = warehouse.rejected_rows.replace(
        rejected_rows(loads.rows, LOAD_NO), loads.partitions
    )
    return warehouse.rejected_rows.read(loads.partitions, snapshot).count()


def exclude_withdrawn_rows(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    return raw.join(warehouse.withdrawn_rows.read(), ROW_ID, "left_anti")


def plan_silver_merge(silver_df: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the per-row actions for merging ``raw`` into ``silver_df``, without modifying any table."""
    return plan_merge(
        silver_df, materialize_with_size(get_latest_rows(raw)), SILVER_MERGE_RULE
    )


def compute_merged_silver(
    silver_df: DataFrame, raw: DataFrame, run_time: datetime
) -> DataFrame:
    return build_merged_rows(
        plan_silver_merge(silver_df, raw), SILVER_MERGE_RULE, run_time
    )
