"""Profile the raw text columns to detect format drift before cleaning hides it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.parsing import (
    amount_issue,
    is_well_formed_amount,
    parse_amount,
    parse_month,
)
from erario.schemas import (
    AMOUNT_COLUMNS,
    CURRENT_LAYOUT,
    MONTH,
    MONTH_TEXT,
    RAW_LOADED_AT,
    ROW_ID,
)

ROWS_PER_TASK = 100_000


def column_profile(raw: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return null, blank, padded and exact distinct counts and the maximum length per load day and text column."""
    value, trimmed = F.col("value"), F.trim("value")
    checks = {
        "n_null": value.isNull(),
        "n_blank": trimmed == "",
        "n_padded": (trimmed != "") & (trimmed != value),
    }
    return (
        value_counts(raw, rows_per_task)
        .groupBy("load_day", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            *(
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ),
            F.count("value").alias("n_distinct"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def value_counts(raw: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Count the occurrences of each value per load day and text column.

    Each task keeps its distinct values in memory, and amounts have high cardinality, so the partition count
    scales with the table to bound task size. Aggregation runs in two stages: values are counted within hash
    buckets of rows, reducing a frequent value to one row per bucket, then the partial counts are summed.
    """
    num_partitions = max(
        raw.count() // rows_per_task + 1,
        raw.sparkSession.sparkContext.defaultParallelism,
    )
    fields = CURRENT_LAYOUT.fields
    group_keys = ("load_day", "column_name", "value")
    load_day = F.col(RAW_LOADED_AT).cast("date")
    bucket = F.pmod(F.xxhash64(*raw.columns), F.lit(num_partitions))
    cells = F.array(
        *(
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))
            for name in fields
        )
    )
    return (
        raw.select(load_day.alias("load_day"), bucket.alias("slice"), *fields)
        .repartition(num_partitions, "load_day", "slice")
        .select("load_day", "slice", F.inline(cells))
        .groupBy("slice", *group_keys)
        .count()
        .repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("count"))
    )


def profile_month_formats(raw: DataFrame) -> DataFrame:
    """Count rows per distinct month string and parse each both leniently and with the strict numeric format."""
    month_counts = raw.groupBy(MONTH_TEXT).agg(F.count("*").alias("n_rows"))
    return month_counts.withColumns(
        {
            MONTH: parse_month(MONTH_TEXT),
            "strict_dt": parse_month(MONTH_TEXT, strict=True),
        }
    )


def amount_issues(raw: DataFrame) -> DataFrame:
    """Return the raw amounts that cleaning converts to null, inflates by dropping a decimal point, or rounds."""
    cells = F.array(
        *(
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_text"))
            for name in AMOUNT_COLUMNS
        )
    )
    candidates = raw.select(ROW_ID, F.inline(cells)).filter(
        ~is_well_formed_amount("raw_text")
    )
    classified = candidates.withColumns(
        {"parsed": parse_amount("raw_text"), "issue": amount_issue("raw_text")}
    )
    return classified.filter(F.col("issue").isNotNull())
