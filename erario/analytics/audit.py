"""Reproducible audit sampling of spending records, stratified by ministry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.columns import all_not_null
from erario.functions.measures import total
from erario.schemas import CODE, MINISTRY, MONTH, PAID

SAMPLING_INTERVAL = 50

_SAMPLING_UNIT_COLUMNS = (MINISTRY, CODE, MONTH)
# A four-digit hex prefix splits a ministry's hashes into 65,536 buckets of roughly equal size.
_HASH_PREFIX_DIGITS = 4


def audit_sample(
    silver: DataFrame, sampling_interval: int = SAMPLING_INTERVAL
) -> DataFrame:
    """Sample one in ``sampling_interval`` body-months per ministry (rounded up), taking the smallest hashes.

    The hash (``ticket``) is the SHA-256 digest of ``code|yyyy-mm-dd``, so the sample is independent of
    amounts and row order. To avoid a full sort per ministry, bucket counts determine which hash
    buckets contribute to the sample, and only those are sorted, each in its own window partition.
    """
    valid_rows = silver.filter(all_not_null(*_SAMPLING_UNIT_COLUMNS))
    unit_hash = F.sha2(F.concat_ws("|", CODE, F.col(MONTH).cast("string")), 256)
    bucket = F.substring(unit_hash, 1, _HASH_PREFIX_DIGITS).alias("lot")
    ministry_window = Window.partitionBy(MINISTRY)
    bucket_offsets = (
        valid_rows.select(*_SAMPLING_UNIT_COLUMNS)
        .distinct()
        .groupBy(MINISTRY, bucket)
        .count()
        .select(
            MINISTRY,
            "lot",
            F.sum("count").over(ministry_window).alias("n_units"),
            (
                F.sum("count").over(ministry_window.orderBy("lot")) - F.col("count")
            ).alias("in_earlier_lots"),
        )
    )
    candidate_buckets = bucket_offsets.filter(
        F.col("in_earlier_lots") * sampling_interval < F.col("n_units")
    )
    candidate_units = (
        valid_rows.select(*_SAMPLING_UNIT_COLUMNS, PAID, bucket)
        .join(candidate_buckets, [MINISTRY, "lot"])
        .groupBy(*_SAMPLING_UNIT_COLUMNS, "n_units", "in_earlier_lots")
        .agg(total(PAID).alias("total_pago"))
        .withColumn("ticket", unit_hash)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(MINISTRY, "in_earlier_lots").orderBy("ticket")
    )
    ranked = candidate_units.withColumn(
        "smaller_tickets", F.col("in_earlier_lots") + rank_in_bucket - 1
    )
    sampled = ranked.filter(
        F.col("smaller_tickets") * sampling_interval < F.col("n_units")
    )
    return sampled.select(*_SAMPLING_UNIT_COLUMNS, "ticket", "n_units", "total_pago")
