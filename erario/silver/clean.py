"""Parse raw string rows into typed rows.

Malformed values never fail a job: either the value becomes null or the row is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.columns import all_not_null
from erario.functions.parsing import is_readable_month, parse_amount, parse_month
from erario.operators.latest import latest_per_key
from erario.schemas import (
    AMOUNT_COLUMNS,
    BODY,
    BODY_TEXT,
    BUSINESS_KEY,
    CODE,
    MINISTRY,
    MINISTRY_TEXT,
    MONTH,
    MONTH_TEXT,
    ROW_ID,
    SOURCE_FILE,
    BUSINESS_COLUMNS,
)

CLEAN_COLUMNS = (ROW_ID, *BUSINESS_COLUMNS, SOURCE_FILE)


def has_business_key() -> Column:
    """Check that a raw row has a non-null code and a parseable month. Blank codes are valid."""
    return all_not_null(CODE, MONTH_TEXT) & is_readable_month(MONTH_TEXT)


def nullify_blank_codes(raw_df: DataFrame) -> DataFrame:
    """Set blank codes to null. Apply before cleaning to reject these rows instead of merging them under one code."""
    return raw_df.withColumn(CODE, F.when(F.trim(CODE) != "", F.col(CODE)))


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a valid business key, trimming the code and parsing the month. Other columns stay unparsed."""
    return raw_df.filter(has_business_key()).withColumns(
        {CODE: F.trim(CODE), MONTH: parse_month(MONTH_TEXT)}
    )


def parse_values(df: DataFrame) -> DataFrame:
    """Trim names and parse amounts. Separate from key parsing so that it can run after deduplication."""
    trimmed_names = {MINISTRY: F.trim(MINISTRY_TEXT), BODY: F.trim(BODY_TEXT)}
    return df.withColumns(
        {**trimmed_names, **{column: parse_amount(column) for column in AMOUNT_COLUMNS}}
    )


def clean_rows(raw_df: DataFrame) -> DataFrame:
    """Return all valid rows with parsed values, without deduplicating."""
    return parse_values(filter_valid_rows(raw_df)).select(*CLEAN_COLUMNS)


def get_latest_rows(raw_df: DataFrame, *, count_as: str | None = None) -> DataFrame:
    """Return the latest valid row per body code and month, with parsed values.

    If ``count_as`` is set, add a column of that name with the number of valid rows for the key.
    """
    valid_df = filter_valid_rows(raw_df).select(
        *BUSINESS_KEY, ROW_ID, MINISTRY_TEXT, BODY_TEXT, *AMOUNT_COLUMNS, SOURCE_FILE
    )
    count_columns = [count_as] if count_as else []
    latest_df = latest_per_key(
        valid_df,
        BUSINESS_KEY,
        ROW_ID,
        *(F.count("*").alias(name) for name in count_columns),
    )
    return parse_values(latest_df).select(*CLEAN_COLUMNS, *count_columns)


def rejected_rows(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rows that ``clean_rows`` drops, with their raw values and a rejection reason."""
    reason = (
        F.when(F.col(MONTH_TEXT).isNull(), "missing_month")
        .when(F.col(CODE).isNull(), "missing_code")
        .otherwise("bad_month")
    )
    return raw_df.filter(~has_business_key()).select(
        ROW_ID, reason.alias("reason"), MONTH_TEXT, CODE, SOURCE_FILE, *extra_columns
    )
