"""Parse tab-separated deliveries and validate each line against a declared layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.columns import any_of
from erario.functions.delimited import (
    has_field_count,
    has_valid_quotes,
    null_if_missing,
    read_fields,
)
from erario.schemas import CURRENT_LAYOUT, FileLayout

BAD_QUOTE = "bad_quote"
FIELD_COUNT = "field_count"
TOO_LONG = "too_long"


def read_lines(lines: DataFrame, layout: FileLayout = CURRENT_LAYOUT) -> DataFrame:
    """Parse each numbered line after the header into line_no, the layout's fields, reason and raw_line.

    ``reason`` is null for valid lines. For invalid lines it holds the rejection reason, and ``raw_line`` holds the
    original text. Fields are read by position without trimming or casting. Other columns pass through unchanged.
    """
    line, fields = F.col("line"), F.col("fields")
    data_lines = lines.filter(F.col("line_no") > 1)
    parsed = data_lines.withColumn(
        "fields",
        F.when(has_field_count(line, len(layout.fields)), read_fields(line, layout)),
    )
    values = {name: null_if_missing(fields[name]) for name in layout.fields}
    return with_rejection_reason(
        parsed.withColumns(values), layout, fields.isNotNull(), has_valid_quotes(line)
    ).drop("fields")


def with_rejection_reason(
    lines: DataFrame,
    layout: FileLayout,
    has_all_fields: Column,
    quotes_valid: Column,
    *priority_reasons: Column,
) -> DataFrame:
    """Replace ``line`` with its first rejection ``reason`` and ``raw_line``, both null for valid lines."""
    too_long = any_of(
        F.length(name) > limit for name, limit in layout.max_lengths.items() if limit
    )
    reason = (
        F.when(has_all_fields, F.when(too_long, TOO_LONG))
        .when(quotes_valid, FIELD_COUNT)
        .otherwise(BAD_QUOTE)
    )
    validated = lines.withColumn("reason", F.coalesce(*priority_reasons, reason))
    return validated.withColumn(
        "raw_line", F.when(F.col("reason").isNotNull(), F.col("line"))
    ).drop("line")
