"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that has one row per key. Null keys never match.

    Adaptive query execution (AQE) splits skewed partitions across tasks, but only when both sides of the join come
    directly from a shuffle. A lookup table is usually an aggregate that is already partitioned by its key,
    which would prevent this optimization. Adding the key's hash to the join keys forces a separate shuffle.
    """
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)
