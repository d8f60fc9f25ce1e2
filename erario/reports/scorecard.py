"""Join the four reports into a ministry scorecard."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.reports.alerts import CRITICAL_THRESHOLD, critical_alerts
from erario.reports.ministries import (
    MINISTRY_NAME,
    budget_execution,
    carry_over_risk,
    payment_ranking,
)
from erario.schemas import MINISTRY
from erario.session import run_concurrently


def build_scorecard(silver: DataFrame) -> DataFrame:
    """Return one row per ministry with the key metrics from each report.

    If a report omits the ministry, its metrics are null, except for alert counts, which default to zero.
    """
    report_jobs = [
        partial(build_report, silver)
        for build_report in (payment_ranking, carry_over_risk, critical_alerts)
    ]
    ranking_df, risk_df, alerts_df = run_concurrently(silver.sparkSession, report_jobs)
    report_dfs = (
        ranking_df.select(
            MINISTRY_NAME, "total_pago", "percentual_do_total", "ranking_pago"
        ),
        risk_df.select(
            MINISTRY_NAME, "total_restos_acumulados", "nivel_risco", "ranking_divida"
        ),
        budget_execution(silver).select(
            MINISTRY_NAME, "taxa_execucao_media", "classificacao_eficiencia"
        ),
        alerts_df.groupBy(MINISTRY_NAME).agg(
            F.count("*").alias("qtd_alertas"),
            F.count_if(F.col("percentual_restos") > CRITICAL_THRESHOLD).alias(
                "qtd_alertas_criticos"
            ),
            F.min("ranking_criticidade").alias("melhor_ranking_criticidade"),
        ),
    )
    scorecard_df = silver.select(MINISTRY).distinct()
    for report_df in report_dfs:
        scorecard_df = scorecard_df.join(
            report_df, F.col(MINISTRY).eqNullSafe(F.col(MINISTRY_NAME)), "left"
        ).drop(MINISTRY_NAME)
    return scorecard_df.withColumnRenamed(MINISTRY, MINISTRY_NAME).fillna(
        0, ["qtd_alertas", "qtd_alertas_criticos"]
    )
