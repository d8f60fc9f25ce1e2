"""Merge auditing and change tracking for the silver layer."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.columns import any_of
from erario.functions.measures import total, total_or_zero
from erario.functions.parsing import parse_amount
from erario.operators.latest import latest_per_key
from erario.operators.merge import (
    ACTION,
    INSERTED,
    UNCHANGED,
    UPDATED,
    MergeCounts,
    differs,
    figures,
    incoming,
    plan_merge,
)
from erario.schemas import (
    AMOUNT_COLUMNS,
    BODY,
    BODY_TEXT,
    BUSINESS_KEY,
    MINISTRY,
    MINISTRY_TEXT,
    MONTH,
    PAID,
    RAW_LOADED_AT,
    ROW_ID,
    SOURCE_FILE,
    BUSINESS_COLUMNS,
)
from erario.session import materialize_with_size, create_small_dataframe
from erario.silver.clean import (
    clean_rows,
    has_business_key,
    get_latest_rows,
    filter_valid_rows,
    parse_values,
)
from erario.silver.upsert import SILVER_MERGE_RULE, plan_silver_merge


def count_actions_per_month(counts: MergeCounts, merged_df: DataFrame) -> DataFrame:
    """Count merge actions for each month of the merged table; target rows with no source match are 'unmatched'."""
    actions = (INSERTED, UPDATED, UNCHANGED)
    records = [
        (month, *(month_counts[action] for action in actions))
        for month, month_counts in counts.by_partition.items()
    ]
    schema = ", ".join([f"{MONTH} date", *(f"{action} long" for action in actions)])
    actions_df = create_small_dataframe(merged_df.sparkSession, records, schema)
    monthly_df = merged_df.groupBy(MONTH).count().join(actions_df, MONTH, "left")
    unmatched_count = (
        F.col("count") - F.col(INSERTED) - F.col(UPDATED) - F.col(UNCHANGED)
    )
    return monthly_df.fillna(0, actions).select(
        MONTH, *actions, unmatched_count.alias("unmatched")
    )


def build_change_feed(silver_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Build the change feed for merging ``raw_df``: inserted rows, plus before and after images of updated rows."""

    def build_row_image(change_type: str, *, from_source: bool) -> Column:
        values = [
            F.col(incoming(name) if from_source else name).alias(name)
            for name in SILVER_MERGE_RULE.updated
        ]
        return F.struct(F.lit(change_type).alias("change"), *BUSINESS_KEY, *values)

    update = F.array(
        build_row_image("update_before", from_source=False),
        build_row_image("update_after", from_source=True),
    )
    insert = F.array(build_row_image("insert", from_source=True))
    row_images = F.when(F.col(ACTION) == INSERTED, insert).when(
        F.col(ACTION) == UPDATED, update
    )
    return plan_silver_merge(silver_df, raw_df).select(F.inline(row_images))


def find_ignored_corrections(silver_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Find target rows that the merge skips despite a name change or an amount changing between null and zero."""
    rule = replace(SILVER_MERGE_RULE, updated=(*SILVER_MERGE_RULE.updated, ROW_ID))
    unchanged_df = plan_merge(silver_df, get_latest_rows(raw_df), rule).filter(
        F.col(ACTION) == UNCHANGED
    )
    return unchanged_df.filter(
        any_of(map(differs, (MINISTRY, BODY, *AMOUNT_COLUMNS)))
    ).select(
        *BUSINESS_KEY,
        F.col(incoming(ROW_ID)).alias(ROW_ID),
        F.col(MINISTRY).alias("stored_superior"),
        F.col(incoming(MINISTRY)).alias("new_superior"),
        F.col(BODY).alias("stored_name"),
        F.col(incoming(BODY)).alias("new_name"),
        any_of(map(differs, AMOUNT_COLUMNS)).alias("null_zero_differs"),
    )


def find_duplicate_keys(silver_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Find business keys with more than one valid raw row.

    Duplicates with a single version of the amounts are harmless; multiple versions make a merge
    without deduplication ambiguous.
    """
    keys = list(BUSINESS_KEY)
    grouped = materialize_with_size(clean_rows(raw_df).drop(MINISTRY, BODY)).groupBy(
        keys
    )
    key_stats_df = grouped.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(SOURCE_FILE).alias("n_files"),
        F.max(ROW_ID).alias("winning_linha_id"),
    )
    # Two distinct counts in one aggregation would shuffle every row twice at its full width.
    version_counts_df = grouped.agg(
        F.count_distinct(figures(AMOUNT_COLUMNS)).alias("n_versions")
    )
    silver_counts_df = silver_df.groupBy(keys).agg(F.count("*").alias("stored_rows"))
    return (
        key_stats_df.filter(F.col("n_rows") > 1)
        .join(version_counts_df, keys)
        .join(silver_counts_df, keys, "left")
        .select(
            *keys, "n_rows", "n_files", "n_versions", "winning_linha_id", "stored_rows"
        )
        .fillna(0, "stored_rows")
    )


def history(raw_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each government body's monthly amounts.

    A version is valid from its load time until the next change. Each load is deduplicated to the
    latest row per key, so a window partition holds at most one row per load.
    """
    valid_df = filter_valid_rows(raw_df).select(
        *BUSINESS_KEY, RAW_LOADED_AT, ROW_ID, MINISTRY_TEXT, BODY_TEXT, *AMOUNT_COLUMNS
    )
    latest_df = parse_values(
        latest_per_key(valid_df, [*BUSINESS_KEY, RAW_LOADED_AT], ROW_ID)
    ).select(*BUSINESS_COLUMNS, RAW_LOADED_AT)
    load_window = Window.partitionBy(*BUSINESS_KEY).orderBy(RAW_LOADED_AT)
    is_new_version = ~figures(AMOUNT_COLUMNS).eqNullSafe(
        F.lag(figures(AMOUNT_COLUMNS)).over(load_window)
    )
    return (
        latest_df.withColumn("opens_version", is_new_version)
        .filter("opens_version")
        .select(
            *BUSINESS_KEY,
            F.row_number().over(load_window).alias("version"),
            MINISTRY,
            BODY,
            *AMOUNT_COLUMNS,
            F.col(RAW_LOADED_AT).alias("valid_from"),
            F.lead(RAW_LOADED_AT).over(load_window).alias("valid_to"),
        )
    )


def compute_restatement_impact(raw_df: DataFrame) -> DataFrame:
    """Compare the first and latest reported payments per month and ministry, treating null as zero."""
    payments_df = (
        filter_valid_rows(raw_df)
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.min_by(PAID, ROW_ID).alias("first"),
            F.max_by(F.struct(PAID, MINISTRY_TEXT), ROW_ID).alias("last"),
        )
        .select(
            MONTH,
            F.trim(f"last.{MINISTRY_TEXT}").alias(MINISTRY),
            F.zeroifnull(parse_amount("first")).alias("first"),
            F.zeroifnull(parse_amount(f"last.{PAID}")).alias("last"),
        )
    )
    paid_delta = F.col("last") - F.col("first")
    return payments_df.groupBy(MONTH, MINISTRY).agg(
        F.count("*").alias("n_keys"),
        F.count_if(paid_delta != 0).alias("n_restated"),
        total("first").alias("pago_primeiro"),
        total("last").alias("pago_ultimo"),
        total(F.abs(paid_delta)).alias("revisao_absoluta"),
    )


def reconcile_files(raw_df: DataFrame) -> DataFrame:
    """Reconcile each file's row counts and payments by outcome: dropped, superseded or passed to the merge."""
    outcomes = ("dropped", "superseded", "winning")
    latest_df = latest_per_key(
        filter_valid_rows(raw_df).select(*BUSINESS_KEY, ROW_ID, SOURCE_FILE, PAID),
        BUSINESS_KEY,
        ROW_ID,
    )
    # Count every valid row as superseded, then reclassify the latest row per key with a -1/+1 adjustment.
    valid_flag = has_business_key().cast("int")
    baseline_df = raw_df.select(
        SOURCE_FILE, PAID, 1 - valid_flag, valid_flag, F.lit(0)
    ).toDF(SOURCE_FILE, PAID, *outcomes)
    adjustments_df = latest_df.select(SOURCE_FILE, PAID, F.lit(0), F.lit(-1), F.lit(1))
    return (
        baseline_df.union(adjustments_df)
        .withColumn(PAID, parse_amount(PAID))
        .groupBy(SOURCE_FILE)
        .agg(
            F.sum(F.col("dropped") + F.col("superseded") + F.col("winning")).alias(
                "n_rows"
            ),
            *(F.sum(outcome).alias(f"n_{outcome}") for outcome in outcomes),
            *(
                total_or_zero(F.col(PAID) * F.col(outcome)).alias(f"pago_{outcome}")
                for outcome in outcomes
            ),
        )
    )
