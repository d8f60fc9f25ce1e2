"""Monitor loads for daily data quality and for gaps in each ministry's deliveries.

Neither monitor needs a watermark. The first keeps one row of state per day; the second uses its stored table as state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from erario.functions.columns import any_of, all_not_null
from erario.functions.measures import percentage
from erario.functions.parsing import is_readable_month, is_unreadable_amount
from erario.functions.times import seconds_between
from erario.quality.freshness import ERROR_AFTER_SECONDS, WARN_AFTER_SECONDS
from erario.schemas import (
    AMOUNT_COLUMNS,
    CODE,
    MINISTRY,
    MINISTRY_TEXT,
    MONTH_TEXT,
    RAW_LOADED_AT,
    TOTAL_TYPE,
    struct_of,
)
from erario.silver.clean import has_business_key
from erario.sources.table import Partitioning, StoredTable
from erario.streaming.batches import create_batch_writer, merge_batch_summary
from erario.warehouse import Warehouse

MINISTRY_BUCKETS = 16

LOAD_QUALITY_SCHEMA = struct_of(
    {
        "load_day": DateType(),
        **dict.fromkeys(
            ("n_rows", "n_missing_code", "n_bad_month", "n_bad_amount", "n_usable"),
            LongType(),
        ),
        "pct_usable": TOTAL_TYPE,
    }
)
DELIVERY_SESSIONS_SCHEMA = struct_of(
    {
        MINISTRY: StringType(),
        "first_load": TimestampNTZType(),
        "last_load": TimestampNTZType(),
        "n_rows": LongType(),
        "silence_seconds": LongType(),
        "silence_status": StringType(),
    }
)


def load_quality(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("load_quality", LOAD_QUALITY_SCHEMA)


def delivery_stretches(warehouse: Warehouse) -> StoredTable:
    def bucket(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(MINISTRY_BUCKETS))

    return warehouse.table(
        "delivery_stretches", DELIVERY_SESSIONS_SCHEMA, Partitioning(MINISTRY, bucket)
    )


def watch_load_quality(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Maintain ``load_quality``: counts per load day of rows with a missing code or an unparseable month or amount."""
    daily_metrics_df = (
        raw.groupBy(F.col(RAW_LOADED_AT).cast("date").alias("load_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(CODE).isNull()).alias("n_missing_code"),
            F.count_if(
                F.col(MONTH_TEXT).isNull() | ~is_readable_month(MONTH_TEXT)
            ).alias("n_bad_month"),
            F.count_if(any_of(map(is_unreadable_amount, AMOUNT_COLUMNS))).alias(
                "n_bad_amount"
            ),
            F.count_if(has_business_key()).alias("n_usable"),
        )
        .withColumn("pct_usable", percentage("n_usable", "n_rows"))
    )
    table = load_quality(warehouse)
    writer = create_batch_writer(
        warehouse,
        "load_quality",
        daily_metrics_df,
        lambda result_df, _: table.replace(result_df),
    )
    return writer.outputMode("complete")


def watch_delivery_stretches(warehouse: Warehouse, raw: DataFrame) -> DataStreamWriter:
    """Maintain ``delivery_stretches``: each ministry's sessions of loads at most 25 hours apart, and the gaps between them.

    Loads on the same day always share a session, so each day is reduced to its first and last load.
    These daily periods are merged with the stored sessions, only in the buckets of the ministries in the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_summary(
            delivery_stretches(warehouse),
            _sessionize(_aggregate_daily_loads(batch_df)),
            batch_id,
            _sessionize,
        )

    return create_batch_writer(warehouse, "delivery_stretches", raw, process_batch)


def _aggregate_daily_loads(raw: DataFrame) -> DataFrame:
    return (
        raw.filter(all_not_null(MINISTRY_TEXT))
        .groupBy(
            F.trim(MINISTRY_TEXT).alias(MINISTRY),
            F.col(RAW_LOADED_AT).cast("date").alias("load_day"),
        )
        .agg(
            F.min(RAW_LOADED_AT).alias("first_load"),
            F.max(RAW_LOADED_AT).alias("last_load"),
            F.count("*").alias("n_rows"),
        )
    )


def _sessionize(periods: DataFrame) -> DataFrame:
    """Merge periods that overlap or are at most WARN_AFTER_SECONDS apart. No input period may contain a longer gap."""
    ministry_window = Window.partitionBy(MINISTRY).orderBy("first_load")
    is_new_session = F.col("first_load") - F.col("load_before") > F.make_dt_interval(
        secs=F.lit(WARN_AFTER_SECONDS)
    )
    gap_seconds = F.col("silence_seconds")
    return (
        periods.withColumn(
            "load_before",
            F.max("last_load").over(
                ministry_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("stretch", F.count_if(is_new_session).over(ministry_window))
        .groupBy(MINISTRY, "stretch")
        .agg(
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
            F.sum("n_rows").alias("n_rows"),
            F.max(
                F.when(is_new_session, seconds_between("load_before", "first_load"))
            ).alias("silence_seconds"),
        )
        .withColumn(
            "silence_status",
            F.when(gap_seconds > ERROR_AFTER_SECONDS, "error").when(
                gap_seconds.isNotNull(), "warn"
            ),
        )
        .drop("stretch")
    )
