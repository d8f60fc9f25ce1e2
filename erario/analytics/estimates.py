"""Fast dashboard statistics, computed without shuffling an entire group into a single task."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.columns import all_not_null
from erario.operators.lookup import join_lookup
from erario.operators.ranking import with_running_totals
from erario.schemas import CODE, MINISTRY, MONTH, PAID

# 2^14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
QUANTILES = {"p50": Decimal("0.5"), "p90": Decimal("0.9"), "p99": Decimal("0.99")}

_GROUP_COLUMNS = [MINISTRY, "ano"]


def estimate_distinct_bodies(silver: DataFrame) -> DataFrame:
    """Estimate the number of distinct body codes per ministry and year, per ministry, and overall.

    Subtotals merge the yearly HyperLogLog sketches, so the table is scanned only once.
    """
    # Hash the code first: the sketch ignores empty strings, which count as a code here.
    yearly_sketches = (
        _with_year(silver, CODE)
        .groupBy(_GROUP_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(CODE), HLL_LG_CONFIG_K).alias("codes"),
        )
    )
    level = (
        F.when(all_not_null("ano"), "ministerio_ano")
        .when(all_not_null(MINISTRY), "ministerio")
        .otherwise("total")
    )
    return (
        yearly_sketches.rollup(*_GROUP_COLUMNS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("approx_bodies"),
        )
        .select(level.alias("nivel"), "*")
    )


def estimate_payment_quantiles(silver: DataFrame) -> DataFrame:
    """Compute the payment ``QUANTILES`` per ministry and year, without interpolation.

    Spark's quantile summary stores doubles, which lose cent precision on large amounts. Instead, payments are
    counted per distinct amount, and a range-partitioned running count gives each amount's exact rank.
    """
    amount_counts = _with_year(silver, PAID).groupBy(*_GROUP_COLUMNS, PAID).count()
    running_counts = with_running_totals(
        amount_counts,
        {"through": F.col("count")},
        dict.fromkeys([*_GROUP_COLUMNS, PAID], F.asc),
    )
    group_stats = running_counts.groupBy(_GROUP_COLUMNS).agg(
        F.sum("count").alias("n_rows"), F.max("through").alias("group_end")
    )
    rank = F.col("through") - F.col("group_end") + F.col("n_rows")
    quantiles = (
        F.min(F.when(rank >= F.col("n_rows") * q, F.col(PAID))).alias(name)
        for name, q in QUANTILES.items()
    )
    return (
        join_lookup(running_counts, group_stats, _GROUP_COLUMNS)
        .groupBy(*_GROUP_COLUMNS, "n_rows")
        .agg(F.max(PAID).alias("max_pago"), *quantiles)
    )


def _with_year(silver: DataFrame, column: str) -> DataFrame:
    return silver.filter(all_not_null(MINISTRY, MONTH, column)).select(
        MINISTRY, F.year(MONTH).alias("ano"), column
    )
