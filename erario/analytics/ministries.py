"""Ministry rankings and spending rollups for dashboards."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.columns import all_not_null
from erario.functions.measures import (
    as_total,
    clamp,
    percentage,
    percentage_of_positive,
    total,
    total_or_zero,
)
from erario.gold.aggregate import amount_totals
from erario.gold.monthly import EFFICIENCY_CLASS, NO_DATA
from erario.operators.ranking import with_rank
from erario.reports.ministries import MIN_MONTHS
from erario.schemas import (
    BODY_COUNT,
    CARRIED,
    CODE,
    COMMITTED,
    GOLD_KEY,
    MINISTRY,
    MONTH,
    PAID,
    AMOUNT_TO_TOTAL_COLUMN,
)

EXECUTION_WEIGHT = Decimal("0.7")


def lowest_execution(
    silver: DataFrame, max_rank: int = 10, min_months: int = MIN_MONTHS
) -> DataFrame:
    """Return each year's bottom ministries by execution rate, including ties, among those with enough months of data."""
    yearly_totals = (
        silver.filter(all_not_null(*GOLD_KEY))
        .groupBy(F.year(MONTH).alias("ano"), MINISTRY)
        .agg(
            F.count_distinct(MONTH).alias("meses_com_dados"),
            total(COMMITTED).alias("total_empenhado"),
            total(PAID).alias("total_pago"),
            percentage_of_positive(total(PAID), total(COMMITTED)).alias(
                "taxa_execucao"
            ),
        )
        .filter(
            all_not_null("taxa_execucao") & (F.col("meses_com_dados") >= min_months)
        )
    )
    ranked = yearly_totals.withColumn(
        "posicao", F.rank().over(Window.partitionBy("ano").orderBy("taxa_execucao"))
    )
    return ranked.filter(F.col("posicao") <= max_rank).withColumn(
        "posicao", F.col("posicao").cast("long")
    )


def efficiency_scores(
    silver: DataFrame, execution_weight: Decimal = EXECUTION_WEIGHT
) -> DataFrame:
    """Compute each ministry's efficiency score (0 to 100), class and rank.

    The score is the weighted mean of the execution rate and 100 minus the carry-over rate. Both are
    percentages of the ministry's own commitments, so the score is independent of size, and both are
    clamped to 0..100, so overpayment is not rewarded. Score and rank are null when total commitments
    are not positive or all payments are null.
    """
    rates = (
        silver.filter(all_not_null(MINISTRY))
        .groupBy(MINISTRY)
        .agg(
            total(COMMITTED).alias("total_empenhado"),
            percentage_of_positive(total(PAID), total(COMMITTED)).alias(
                "taxa_execucao"
            ),
            percentage_of_positive(total_or_zero(CARRIED), total(COMMITTED)).alias(
                "percentual_restos"
            ),
        )
    )
    execution_score = clamp(F.col("taxa_execucao"), 0, 100)
    carry_over_score = 100 - clamp(F.col("percentual_restos"), 0, 100)
    score = execution_score * execution_weight + carry_over_score * (
        1 - execution_weight
    )
    scores = rates.withColumn("score_eficiencia", as_total(score))
    has_score = all_not_null("score_eficiencia")
    return with_rank(scores, "posicao", {"score_eficiencia": F.desc_nulls_last}).select(
        *scores.columns,
        F.when(has_score, EFFICIENCY_CLASS.grade("score_eficiencia"))
        .otherwise(NO_DATA)
        .alias("classificacao"),
        F.when(has_score, F.col("posicao")).alias("posicao"),
    )


def spending_rollup(silver: DataFrame) -> DataFrame:
    """Roll up totals by body, ministry, year and overall. ``nivel`` distinguishes subtotals from null group keys.

    The input is pre-aggregated to yearly totals per body, so the rollup expands only those rows for each level.
    """
    rollup_keys = ("ano", MINISTRY, CODE)
    body_totals = (
        silver.withColumn("ano", F.year(MONTH))
        .groupBy(*rollup_keys)
        .agg(*amount_totals())
    )
    level = (
        F.when(F.grouping("ano") == 1, "total")
        .when(F.grouping(MINISTRY) == 1, "ano")
        .when(F.grouping(CODE) == 1, "ministerio")
        .otherwise("orgao")
    )
    totals = (
        body_totals.withColumn("counted_code", F.col(CODE))
        .rollup(*rollup_keys)
        .agg(
            level.alias("nivel"),
            *(total(name).alias(name) for name in AMOUNT_TO_TOTAL_COLUMN.values()),
            F.count_distinct("counted_code").alias(BODY_COUNT),
        )
    )
    execution_rate = percentage("total_pago", "total_empenhado").alias("taxa_execucao")
    return totals.select(
        "nivel",
        *rollup_keys,
        *AMOUNT_TO_TOTAL_COLUMN.values(),
        BODY_COUNT,
        execution_rate,
    )
