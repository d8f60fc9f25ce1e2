"""Views over the monthly gold aggregate. Each accepts either the computed DataFrame or the stored table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.measures import ThresholdClassifier, as_total, total
from erario.functions.times import value_months_earlier
from erario.operators.ranking import with_rank
from erario.schemas import GOLD_KEY, MINISTRY, MONTH, CARRY_OVER_RATIO, EXECUTION_RATE

# Thresholds (in percent) and labels for the monthly views.
LOW_EXECUTION = 50
HIGH_CARRY_OVER = 30
NO_DATA = "SEM_DADOS"
CARRY_OVER_FLAG = ThresholdClassifier({HIGH_CARRY_OVER: "CRITICO"}, otherwise="NORMAL")
EFFICIENCY_CLASS = ThresholdClassifier(
    {80: "ALTA", LOW_EXECUTION: "MEDIA"}, otherwise="BAIXA", inclusive=True
)
CRITICALITY = ThresholdClassifier({100: "CRITICO", 50: "ALTO"}, otherwise="MEDIO")
ALERT_CAUSE = "Execução de %s%% com restos a pagar de %s%% do valor pago"


def monthly_ranking(gold: DataFrame) -> DataFrame:
    """Rank ministries by amount paid within each month, with null totals last."""
    metrics_df = gold.select(*GOLD_KEY, "total_pago", "total_empenhado", EXECUTION_RATE)
    return with_rank(
        metrics_df, "posicao_ranking", {"total_pago": F.desc_nulls_last}, within=[MONTH]
    )


def carry_over_flags(gold: DataFrame) -> DataFrame:
    """Flag the months whose registered carry-over exceeds 30 percent of the amount paid."""
    has_data = (F.col("total_pago") > 0) & F.col("total_restos_inscritos").isNotNull()
    flag = F.when(has_data, CARRY_OVER_FLAG.grade(CARRY_OVER_RATIO)).otherwise(NO_DATA)
    total_cols = ("total_restos_inscritos", "total_restos_pagos")
    return gold.select(
        *GOLD_KEY, *total_cols, CARRY_OVER_RATIO, flag.alias("flag_alerta_restos")
    )


def efficiency_classes(gold: DataFrame) -> DataFrame:
    """Classify each month's execution rate as high (>= 80), medium (>= 50) or low."""
    has_data = (F.col("total_empenhado") > 0) & F.col("total_pago").isNotNull()
    label = F.when(has_data, EFFICIENCY_CLASS.grade(EXECUTION_RATE)).otherwise(NO_DATA)
    total_cols = ("total_empenhado", "total_liquidado", "total_pago")
    return gold.select(
        *GOLD_KEY, *total_cols, EXECUTION_RATE, label.alias("classificacao_eficiencia")
    )


def cross_alerts(
    gold: DataFrame, criticality: ThresholdClassifier = CRITICALITY
) -> DataFrame:
    """Return alerts for months with an execution rate below 50 percent and a carry-over ratio above 30 percent."""
    cause = F.format_string(
        ALERT_CAUSE,
        F.col(EXECUTION_RATE).cast("string"),
        F.col(CARRY_OVER_RATIO).cast("string"),
    )
    return gold.filter(
        (F.col(EXECUTION_RATE) < LOW_EXECUTION)
        & (F.col(CARRY_OVER_RATIO) > HIGH_CARRY_OVER)
    ).select(
        *GOLD_KEY,
        EXECUTION_RATE,
        CARRY_OVER_RATIO,
        criticality.grade(CARRY_OVER_RATIO).alias("nivel_criticidade"),
        cause.alias("motivo_alerta"),
    )


def alert_work_list(gold: DataFrame, level: str) -> DataFrame:
    """Return all cross alerts at the given level, ranked by descending carry-over ratio."""
    alerts_df = (
        cross_alerts(gold)
        .filter(F.col("nivel_criticidade") == level)
        .select(*GOLD_KEY, EXECUTION_RATE, CARRY_OVER_RATIO)
    )
    ranked_df = with_rank(
        alerts_df, "posicao", {CARRY_OVER_RATIO: F.desc, MINISTRY: F.asc, MONTH: F.asc}
    )
    return ranked_df.select("posicao", *alerts_df.columns)


def monthly_evolution(gold: DataFrame) -> DataFrame:
    """Return each ministry's execution rate and month-over-month change, numbered by ministry and month."""
    rate_change = F.col(EXECUTION_RATE) - value_months_earlier(
        EXECUTION_RATE, 1, series=MINISTRY, day=MONTH
    )
    rates_df = gold.select(
        MINISTRY, MONTH, EXECUTION_RATE, as_total(rate_change).alias("variacao_pp")
    )
    return with_rank(rates_df, "posicao", {MINISTRY: F.asc, MONTH: F.asc})


def top_recent_payers(
    gold: DataFrame, today: date, months: int = 3, top_n: int = 5
) -> DataFrame:
    """Return the top ministries by amount paid since ``months`` months before ``today``. Null totals sort first."""
    recent_df = gold.filter(F.col(MONTH) >= F.add_months(F.lit(today), -months))
    totals_df = recent_df.groupBy(MINISTRY).agg(total("total_pago").alias("total_pago"))
    sort_order = [F.desc_nulls_first("total_pago"), F.asc(MINISTRY)]
    return (
        totals_df.orderBy(sort_order)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(sort_order)).alias("posicao"), "*")
    )


MONTHLY_VIEWS = {
    "gold_monthly_ranking": monthly_ranking,
    "gold_restos_flag": carry_over_flags,
    "gold_efficiency_class": efficiency_classes,
    "gold_cross_alert": cross_alerts,
}
