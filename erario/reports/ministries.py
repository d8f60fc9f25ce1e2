"""Reports with one row per ministry. Rows with a null ministry form their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.measures import (
    ThresholdClassifier,
    as_total,
    mean,
    percentage,
    total,
)
from erario.operators.ranking import with_rank
from erario.schemas import BODY, CARRIED, COMMITTED, MINISTRY, MONTH, PAID, VERIFIED

MINISTRY_NAME = "nome_ministerio"
MIN_MONTHS = 6

# Percentage thresholds and their report labels.
FISCAL_RISK = ThresholdClassifier(
    {50: "Risco Extremo", 30: "Risco Alto", 15: "Risco Médio"}, otherwise="Risco Baixo"
)
EXECUTION_GRADE = ThresholdClassifier(
    {80: "Excelente", 60: "Bom", 40: "Regular", 20: "Ruim"},
    otherwise="Crítico",
    inclusive=True,
)

# Ratios between spending stages, as (numerator, denominator).
STAGE_RATIOS = {
    "execucao_mensal": (PAID, COMMITTED),
    "liquidacao_mensal": (VERIFIED, COMMITTED),
    "eficiencia_pagamento": (PAID, VERIFIED),
    "percentual_restos": (CARRIED, COMMITTED),
}


def payment_ranking(silver: DataFrame) -> DataFrame:
    """Rank ministries by total paid, keeping only positive totals, and compute their share of all payments.

    Refunds reduce a ministry's total but not the sum of all payments, so shares may not add up to 100.
    """
    totals_df = silver.groupBy(F.col(MINISTRY).alias(MINISTRY_NAME)).agg(
        F.count_distinct(BODY).alias("qtd_orgaos_vinculados"),
        total(COMMITTED).alias("total_empenhado"),
        total(VERIFIED).alias("total_liquidado"),
        total(PAID).alias("total_pago"),
        total(CARRIED).alias("total_restos"),
    )
    total_payments = silver.filter(F.col(PAID) > 0).agg(total(PAID)).scalar()
    return with_rank(
        totals_df.filter(F.col("total_pago") > 0),
        "ranking_pago",
        {"total_pago": F.desc},
    ).select(
        *totals_df.columns,
        percentage("total_pago", total_payments).alias("percentual_do_total"),
        "ranking_pago",
        percentage("total_pago", "total_empenhado").alias("taxa_execucao"),
    )


def carry_over_risk(silver: DataFrame) -> DataFrame:
    """Rank ministries by total carry-over and classify their fiscal risk, using only rows with positive carry-over."""
    carry_over_pct = percentage(total(CARRIED), total(COMMITTED))
    totals_df = (
        silver.filter(F.col(CARRIED) > 0)
        .groupBy(F.col(MINISTRY).alias(MINISTRY_NAME))
        .agg(
            F.count_distinct(BODY).alias("orgaos_com_restos"),
            total(CARRIED).alias("total_restos_acumulados"),
            total(COMMITTED).alias("total_empenhado"),
            carry_over_pct.alias("percentual_empenhado_restos"),
            F.min(MONTH).alias("primeiro_mes_restos"),
            F.max(MONTH).alias("ultimo_mes_restos"),
        )
    )
    classified_df = totals_df.withColumn(
        "nivel_risco", FISCAL_RISK.grade("percentual_empenhado_restos")
    )
    return with_rank(
        classified_df, "ranking_divida", {"total_restos_acumulados": F.desc}
    )


def aggregate_monthly_stages(silver: DataFrame) -> DataFrame:
    """Compute committed and paid totals and ``STAGE_RATIOS`` per ministry and month. Undefined ratios are null."""
    return silver.groupBy(MINISTRY, MONTH).agg(
        total(COMMITTED).alias("empenhado_mes"),
        total(PAID).alias("pago_mes"),
        *(
            percentage(total(numerator), total(denominator)).alias(name)
            for name, (numerator, denominator) in STAGE_RATIOS.items()
        ),
    )


def budget_execution(silver: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Grade ministries with at least ``min_months`` of data by the unweighted mean of their monthly execution rates."""
    mean_execution = mean("execucao_mensal")
    return (
        aggregate_monthly_stages(silver)
        .groupBy(F.col(MINISTRY).alias(MINISTRY_NAME))
        .agg(
            F.count(MONTH).alias("meses_com_dados"),
            as_total(mean("empenhado_mes")).alias("media_empenhado_mensal"),
            as_total(mean("pago_mes")).alias("media_pago_mensal"),
            as_total(mean_execution).alias("taxa_execucao_media"),
            as_total(mean("eficiencia_pagamento")).alias("eficiencia_pagamento_media"),
            F.max("execucao_mensal").alias("melhor_execucao_mensal"),
            F.min("execucao_mensal").alias("pior_execucao_mensal"),
            EXECUTION_GRADE.grade(mean_execution).alias("classificacao_eficiencia"),
        )
        .filter(F.col("meses_com_dados") >= min_months)
    )
