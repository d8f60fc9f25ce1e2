"""Transformations for the legacy seven-column schema, which has no body code or paid carry-over amount."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.columns import all_not_null
from erario.functions.measures import as_total, total
from erario.functions.parsing import parse_amount, parse_month
from erario.operators.similarity import find_nearest_matches
from erario.schemas import (
    AMOUNT_TYPE,
    BODY,
    CARRIED,
    CARRIED_PAID,
    CODE,
    COMMITTED,
    LEGACY_AMOUNT_COLUMNS,
    LEGACY_BODY,
    LEGACY_CARRIED,
    LEGACY_MONTH,
    LEGACY_TOTAL_COLUMNS,
    MINISTRY,
    MONTH,
    MONTH_TEXT,
    PAID,
    BUSINESS_COLUMNS,
    VERIFIED,
)
from erario.session import materialize

_NAME_COLUMNS = [MINISTRY, LEGACY_BODY]


def clean_legacy(legacy_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse legacy rows and drop those without a valid month. Keeps legacy column names and does not deduplicate."""
    return legacy_df.select(
        parse_month(MONTH_TEXT).alias(LEGACY_MONTH),
        *(F.trim(column).alias(column) for column in _NAME_COLUMNS),
        *(parse_amount(column).alias(column) for column in LEGACY_AMOUNT_COLUMNS),
        *extra_columns,
    ).filter(F.col(LEGACY_MONTH).isNotNull())


def to_current_schema(clean_legacy_df: DataFrame) -> DataFrame:
    """Map cleaned legacy rows to the current schema so that the same aggregations and reports can run on them."""
    renamed_df = clean_legacy_df.withColumnsRenamed(
        {LEGACY_MONTH: MONTH, LEGACY_BODY: BODY, LEGACY_CARRIED: CARRIED}
    )
    missing_columns = {
        CODE: F.lit(None).cast("string"),
        CARRIED_PAID: F.lit(None).cast(AMOUNT_TYPE),
    }
    return renamed_df.withColumns(missing_columns).select(*BUSINESS_COLUMNS)


def aggregate_monthly_totals(
    clean_legacy_df: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Sum the four legacy amount columns per month and ministry, and compute any ``extra_aggs``."""
    grouped = clean_legacy_df.filter(all_not_null(MINISTRY)).groupBy(
        LEGACY_MONTH, MINISTRY
    )
    return grouped.agg(
        *(
            total(column).alias(name)
            for column, name in zip(LEGACY_AMOUNT_COLUMNS, LEGACY_TOTAL_COLUMNS)
        ),
        *extra_aggs,
    )


def backfill_codes(legacy_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Look up the earliest silver code and distinct code count for each legacy (ministry, body) pair by exact name."""
    earliest = F.min(F.struct(F.col(MONTH).isNull(), MONTH, CODE))
    codes_df = (
        silver_df.filter(F.col(CODE) != "")
        .groupBy(MINISTRY, F.col(BODY).alias(LEGACY_BODY))
        .agg(F.count_distinct(CODE).alias("n_codes"), earliest[CODE].alias(CODE))
    )
    return (
        _count_name_pairs(legacy_df)
        .join(codes_df, _NAME_COLUMNS, "left")
        .fillna(0, "n_codes")
    )


def fuzzy_match_names(
    legacy_df: DataFrame, silver_df: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Find the closest silver name in the same ministry for each legacy body name with no exact match.

    Edit distance is case-insensitive, and ties go to the name that sorts first. Both result columns
    are null if no name is within ``max_distance`` edits.
    """
    silver_names_df = materialize(
        silver_df.filter(all_not_null(MINISTRY, BODY))
        .select(MINISTRY, BODY)
        .toDF(*_NAME_COLUMNS)
        .distinct()
    )
    unmatched_df = materialize(
        _count_name_pairs(legacy_df)
        .select(_NAME_COLUMNS)
        .join(silver_names_df, _NAME_COLUMNS, "left_anti")
    )
    match_keys = [F.col(MINISTRY).alias("scope"), F.lower(LEGACY_BODY).alias("text")]
    search_df = unmatched_df.select(*_NAME_COLUMNS, *match_keys)
    candidates_df = silver_names_df.groupBy(*match_keys).agg(
        F.min(LEGACY_BODY).alias("name")
    )
    matched_df = search_df.join(
        find_nearest_matches(search_df, candidates_df, max_distance),
        ["scope", "text"],
        "left",
    )
    return matched_df.select(
        *_NAME_COLUMNS, F.col("name").alias("matched_name"), "distance"
    )


def build_yearly_history(
    legacy_df: DataFrame, silver_df: DataFrame, cutover: date
) -> DataFrame:
    """Compute yearly totals per ministry, using legacy rows before ``cutover`` and silver rows from then on."""
    pre_cutover_df = to_current_schema(clean_legacy(legacy_df)).filter(
        F.col(MONTH) < cutover
    )
    combined_df = pre_cutover_df.unionByName(
        silver_df.filter(F.col(MONTH) >= cutover).select(*BUSINESS_COLUMNS)
    ).filter(F.col(MINISTRY).isNotNull())
    yearly_df = combined_df.groupBy(F.year(MONTH).alias("ano"), MINISTRY).agg(
        F.count_distinct(F.month(MONTH)).alias("meses_com_dados"),
        total(COMMITTED).alias("total_empenhado"),
        total(VERIFIED).alias("total_liquidado"),
        total(PAID).alias("total_pago"),
        total(CARRIED).alias("total_restos"),
    )
    prior_year_window = Window.partitionBy(MINISTRY).orderBy("ano").rangeBetween(-1, -1)
    return yearly_df.withColumn(
        "variacao_pago",
        as_total(F.col("total_pago") - F.max("total_pago").over(prior_year_window)),
    )


def _count_name_pairs(legacy_df: DataFrame) -> DataFrame:
    names_df = legacy_df.filter(all_not_null(*_NAME_COLUMNS)).select(
        *(F.trim(column).alias(column) for column in _NAME_COLUMNS)
    )
    return names_df.groupBy(_NAME_COLUMNS).agg(F.count("*").alias("n_rows"))
