"""Carry-over alerts: months in which an agency's carry-over exceeds 25% of its committed amount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.columns import as_column
from erario.functions.measures import ThresholdClassifier, percentage, total
from erario.operators.ranking import with_rank
from erario.reports.ministries import MINISTRY_NAME
from erario.schemas import BODY, CARRIED, COMMITTED, MINISTRY, MONTH

# Carry-over thresholds as a percentage of the committed amount, and the labels reported when each is exceeded.
ALERT_THRESHOLD = 25
HIGH_THRESHOLD = 50
CRITICAL_THRESHOLD = 100
ALERT_LEVEL = ThresholdClassifier(
    {CRITICAL_THRESHOLD: "🚨 CRÍTICO ABSOLUTO", HIGH_THRESHOLD: "🔴 ALERTA MÁXIMO"},
    otherwise="🟠 ALERTA MODERADO",
)
RECOMMENDED_ACTION = ThresholdClassifier(
    {
        CRITICAL_THRESHOLD: "Revisão urgente: restos maiores que empenhos",
        HIGH_THRESHOLD: "Necessário plano de quitação imediato",
    },
    otherwise="Acompanhamento semanal obrigatório",
)

_ALERT_KEY = {MINISTRY: MINISTRY_NAME, BODY: "orgao_vinculado", MONTH: "mes_critico"}


def is_alert(carry_over_percentage: Column | str) -> Column:
    return as_column(carry_over_percentage) > ALERT_THRESHOLD


def critical_alerts(silver: DataFrame) -> DataFrame:
    """Return alerts by ministry, agency name and month, with their level, recommended action and overall rank."""
    alerts = (
        silver.groupBy(*_ALERT_KEY)
        .agg(
            total(COMMITTED).alias("empenhado_mes"),
            total(CARRIED).alias("restos_mes"),
            percentage(total(CARRIED), total(COMMITTED)).alias("percentual_restos"),
            F.count_if(F.col(COMMITTED) < 0).alias("qtd_empenhos_negativos"),
        )
        .filter(is_alert("percentual_restos"))
        .withColumnsRenamed(_ALERT_KEY)
    )
    return with_rank(
        alerts, "ranking_criticidade", {"percentual_restos": F.desc}
    ).select(
        *alerts.columns,
        ALERT_LEVEL.grade("percentual_restos").alias("nivel_critico"),
        RECOMMENDED_ACTION.grade("percentual_restos").alias("acao_recomendada"),
        "ranking_criticidade",
    )


def diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the alerts that were 'opened', 'closed', 'raised' or 'lowered' between two versions of the silver table.

    The versions are unioned and aggregated once, which avoids building and joining two reports.
    """

    def alert_percentage(in_version: Column) -> Column:
        share = percentage(
            total(F.when(in_version, F.col(CARRIED))),
            total(F.when(in_version, F.col(COMMITTED))),
        )
        return F.when(is_alert(share), share)

    columns = [*_ALERT_KEY, CARRIED, COMMITTED]
    combined = before.select(*columns, F.lit(False).alias("later")).union(
        after.select(*columns, F.lit(True))
    )
    comparison = combined.groupBy(*_ALERT_KEY).agg(
        alert_percentage(~F.col("later")).alias("percentual_antes"),
        alert_percentage(F.col("later")).alias("percentual_depois"),
    )
    old = F.col("percentual_antes")
    new = F.col("percentual_depois")
    has_changed = (old.isNull() != new.isNull()) | (
        ALERT_LEVEL.grade(old) != ALERT_LEVEL.grade(new)
    )
    change = (
        F.when(old.isNull(), "opened")
        .when(new.isNull(), "closed")
        .when(new > old, "raised")
        .otherwise("lowered")
    )
    return (
        comparison.filter(has_changed)
        .select(*_ALERT_KEY, change.alias("change"), old, new)
        .withColumnsRenamed(_ALERT_KEY)
    )
