"""Freshness checks and load summaries for tables that are loaded daily."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.measures import ThresholdClassifier
from erario.functions.times import seconds_between, wall_clock
from erario.schemas import SILVER_LOADED_AT

# Warn after one missed nightly load and error after two, each with a one-hour grace period.
WARN_AFTER_SECONDS = 25 * 3600
ERROR_AFTER_SECONDS = 49 * 3600
STALENESS = ThresholdClassifier(
    {ERROR_AFTER_SECONDS: "error", WARN_AFTER_SECONDS: "warn"}, otherwise="pass"
)


def freshness(
    df: DataFrame,
    check_times: Sequence[datetime],
    loaded_at: str = SILVER_LOADED_AT,
    thresholds: ThresholdClassifier = STALENESS,
) -> DataFrame:
    """Return the age and status of the latest load at each check time. A table that was never loaded gets 'error'."""
    age = seconds_between("newest_load", "checked_at")
    return (
        df.agg(F.max(loaded_at).alias("newest_load"))
        .select(
            F.explode(F.array(*map(wall_clock, check_times))).alias("checked_at"),
            "newest_load",
        )
        .withColumns(
            {
                "age_seconds": age,
                "status": F.when(age.isNull(), "error").otherwise(
                    thresholds.grade(age)
                ),
            }
        )
    )


def summarize_loads(df: DataFrame, loaded_at: str) -> DataFrame:
    """Return one row with the total row count, the earliest and latest load times, and the latest load's row count."""
    return (
        df.groupBy(loaded_at)
        .count()
        .agg(
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.min(loaded_at).alias("oldest_load"),
            F.max(loaded_at).alias("newest_load"),
            F.zeroifnull(F.max_by("count", loaded_at)).alias("rows_in_newest_load"),
        )
    )
