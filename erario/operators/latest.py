"""Deduplicate rows by keeping the latest one per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_col`` for each key, plus any ``extra_aggs`` over that key's rows.

    This uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    aggregated = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("_latest"), *extra_aggs
    )
    return aggregated.select(*keys, "_latest.*", *aggregated.columns[len(keys) + 1 :])
