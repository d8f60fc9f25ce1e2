"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluated once. The generator stops Catalyst from inlining it into later filters."""
    return df.withColumn(name, F.explode(F.array(expr)))


def array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def find_bucket_index(value: Column, bounds: Sequence[int], offset: int = 0) -> Column:
    """Binary-search the ascending ``bounds`` for the index of the last bound that is <= ``value``."""
    if len(bounds) == 1:
        return F.lit(offset)
    mid = len(bounds) // 2
    lower = find_bucket_index(value, bounds[:mid], offset)
    upper = find_bucket_index(value, bounds[mid:], offset + mid)
    return F.when(value < bounds[mid], lower).otherwise(upper)
