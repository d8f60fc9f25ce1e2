"""Raise carry-over alerts as raw rows arrive, and clear them when a restatement removes the cause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StringType

from erario.functions.columns import all_not_null
from erario.functions.measures import percentage
from erario.reports.alerts import is_alert
from erario.schemas import (
    BUSINESS_KEY,
    CARRIED,
    CODE,
    COMMITTED,
    MONTH,
    ROW_ID,
    TOTAL_TYPE,
    struct_of,
)
from erario.silver.clean import clean_rows
from erario.sources.table import StoredTable
from erario.streaming.batches import create_batch_writer, merge_batch_summary
from erario.warehouse import PARTITION_BY_MONTH, Warehouse

ALERT_STATES_SCHEMA = struct_of(
    {
        CODE: StringType(),
        MONTH: DateType(),
        "first_alert_id": LongType(),
        "pior_percentual": TOTAL_TYPE,
        "percentual_atual": TOTAL_TYPE,
        "status": StringType(),
        ROW_ID: LongType(),
    }
)


def get_alert_state_table(warehouse: Warehouse) -> StoredTable:
    """Return the per-key state table. Keys that never alerted have a null status and are kept to handle late rows."""
    return warehouse.table("live_alerts", ALERT_STATES_SCHEMA, PARTITION_BY_MONTH)


def raised_alerts(warehouse: Warehouse) -> DataFrame:
    """Return every key that has alerted, with status 'open' if its latest row still alerts and 'cleared' otherwise."""
    return (
        get_alert_state_table(warehouse)
        .read()
        .filter(all_not_null("status"))
        .drop(ROW_ID)
    )


def watch_alerts(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Return a stream writer that updates the alert state table. Raw rows may arrive out of order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_summary(
            get_alert_state_table(warehouse),
            _merge_states(_compute_row_states(batch_df)),
            batch_id,
            _merge_states,
        )

    return create_batch_writer(warehouse, "alerts", raw, process_batch)


def _compute_row_states(raw: DataFrame) -> DataFrame:
    carryover_pct = F.col("percentual_atual")
    return (
        clean_rows(raw)
        .select(
            *BUSINESS_KEY,
            ROW_ID,
            percentage(CARRIED, COMMITTED).alias("percentual_atual"),
        )
        .withColumn("first_alert_id", F.when(is_alert(carryover_pct), F.col(ROW_ID)))
        .withColumn("pior_percentual", F.when(is_alert(carryover_pct), carryover_pct))
    )


def _merge_states(states: DataFrame) -> DataFrame:
    merged_df = states.groupBy(*BUSINESS_KEY).agg(
        F.min("first_alert_id").alias("first_alert_id"),
        F.max("pior_percentual").alias("pior_percentual"),
        F.max_by("percentual_atual", ROW_ID).alias("percentual_atual"),
        F.max(ROW_ID).alias(ROW_ID),
    )
    status = F.when(is_alert("percentual_atual"), "open").when(
        all_not_null("first_alert_id"), "cleared"
    )
    return merged_df.withColumn("status", status)
