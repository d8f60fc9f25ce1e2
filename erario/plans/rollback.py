"""Roll back a nightly load that was already merged, and correct the silver and gold tables."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.measures import total
from erario.functions.times import wall_clock
from erario.gold.aggregate import refresh_gold
from erario.operators.lookup import join_lookup
from erario.operators.merge import plan_merge, build_merged_rows
from erario.schemas import BUSINESS_KEY, PAID, RAW_LOADED_AT, ROW_ID
from erario.session import materialize_with_size
from erario.silver.clean import get_latest_rows, filter_valid_rows
from erario.silver.upsert import SILVER_MERGE_RULE, exclude_withdrawn_rows
from erario.sources.places import PLACE
from erario.warehouse import LOAD_DAY, Warehouse

_KEY = list(BUSINESS_KEY)


def roll_back_load(
    warehouse: Warehouse, load_date: date, run_time: datetime
) -> DataFrame:
    """Roll back the raw rows loaded on ``load_date`` and return the action taken for each affected key.

    A key is affected if its latest valid row came from that load. It is rebuilt by merging its remaining raw rows into
    the initial silver import: it is 'replaced' if it has other raw rows, else 'restored' if it was imported, else
    'deleted'. Withdrawn rows are quarantined and excluded from later merges. Each table is updated atomically, and
    the job is idempotent: a rerun only completes the work left by a failed run.
    """
    snapshot = warehouse.silver.snapshot()
    rollback_marker = f"withdrew_{load_date}"
    load_partitions = [str(load_date)]
    if rollback_marker not in snapshot.marks:
        start = datetime.combine(load_date, time())
        loaded_at = F.col(RAW_LOADED_AT)
        on_load_date = (loaded_at >= wall_clock(start)) & (
            loaded_at < wall_clock(start + timedelta(days=1))
        )
        warehouse.withdrawn_rows.replace(
            warehouse.raw.read()
            .filter(on_load_date)
            .withColumn(LOAD_DAY, F.lit(load_date)),
            load_partitions,
        )

        affected = materialize_with_size(
            _find_affected_keys(
                warehouse, warehouse.withdrawn_rows.read(load_partitions)
            )
        )
        months = warehouse.silver.partitions_of(affected)
        keys = affected.select(_KEY)
        current = warehouse.silver.read_with_places(months, snapshot).select(
            *_KEY, PAID, *PLACE
        )
        outdated = materialize_with_size(join_lookup(current, keys, _KEY, "left_semi"))
        imported = join_lookup(
            warehouse.silver.read(months, warehouse.imported_silver()),
            keys,
            _KEY,
            "left_semi",
        )
        merge_plan = plan_merge(
            imported, affected.filter(F.col(ROW_ID).isNotNull()), SILVER_MERGE_RULE
        )
        rebuilt = materialize_with_size(
            build_merged_rows(merge_plan, SILVER_MERGE_RULE, run_time)
        )

        report = _build_rollback_report(affected, outdated, rebuilt)
        warehouse.withdrawals.replace(
            report.withColumn(LOAD_DAY, F.lit(load_date)), load_partitions
        )
        warehouse.silver.amend(
            outdated, rebuilt, months, after=snapshot, marks={rollback_marker: 1}
        )
    refresh_gold(warehouse, run_time, exact=True)
    return warehouse.withdrawals.read(load_partitions).drop(LOAD_DAY)


def _find_affected_keys(warehouse: Warehouse, withdrawn: DataFrame) -> DataFrame:
    """Return the keys whose latest valid row was withdrawn, each with its latest remaining row, if any."""
    withdrawn_keys = (
        filter_valid_rows(withdrawn)
        .groupBy(_KEY)
        .agg(F.max(ROW_ID).alias("withdrawn_linha_id"))
    )
    remaining = filter_valid_rows(
        exclude_withdrawn_rows(warehouse, warehouse.raw.read())
    )
    latest_remaining = get_latest_rows(
        join_lookup(remaining, withdrawn_keys, _KEY, "left_semi")
    )
    is_latest_withdrawn = F.col(ROW_ID).isNull() | (
        F.col("withdrawn_linha_id") > F.col(ROW_ID)
    )
    return withdrawn_keys.join(latest_remaining, _KEY, "left").filter(
        is_latest_withdrawn
    )


def _build_rollback_report(
    affected: DataFrame, rows_before: DataFrame, rows_after: DataFrame
) -> DataFrame:
    action = (
        F.when(F.col(ROW_ID).isNotNull(), "replaced")
        .when(F.col("rows") > 0, "restored")
        .otherwise("deleted")
    )
    return (
        affected.join(
            rows_before.groupBy(_KEY).agg(total(PAID).alias("pago_antes")), _KEY, "left"
        )
        .join(
            rows_after.groupBy(_KEY).agg(
                total(PAID).alias("pago_depois"), F.count("*").alias("rows")
            ),
            _KEY,
            "left",
        )
        .withColumns({"new_linha_id": F.col(ROW_ID), "action": action})
    )
