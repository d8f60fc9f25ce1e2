"""Data quality test suites for the silver table, the monthly gold views and the dashboard reports.

Accepted labels are hard-coded as the dashboards expect them, rather than imported from the code that writes them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from erario.gold.monthly import MONTHLY_VIEWS
from erario.quality.rules import (
    WARN,
    QualityReport,
    RelationshipRule,
    Rule,
    accepted_values,
    minimum,
    not_null,
    run_suites,
)
from erario.reports.alerts import ALERT_THRESHOLD
from erario.reports.ministries import MIN_MONTHS, MINISTRY_NAME
from erario.schemas import (
    CODE,
    COMMITTED,
    GOLD_KEY,
    MINISTRY,
    MONTH,
    PAID,
    CARRY_OVER_RATIO,
    EXECUTION_RATE,
    SILVER_LOADED_AT,
)

SILVER = "silver"
_KEY_AND_PAYMENT_RULES = (
    *not_null(CODE, MONTH, MINISTRY, PAID, SILVER_LOADED_AT),
    *minimum(0, PAID, name="non_negative"),
)
SILVER_RULES = (*_KEY_AND_PAYMENT_RULES, *minimum(0, COMMITTED, name="non_negative"))
# Agencies use negative commitments to cancel earlier ones, so teams may prefer a warning to a failure.
LENIENT_SILVER_RULES = (
    *_KEY_AND_PAYMENT_RULES,
    *minimum(0, COMMITTED, name="non_negative", severity=WARN),
)

EFFICIENCY_LABELS = accepted_values(
    "classificacao_eficiencia", ("ALTA", "MEDIA", "BAIXA", "SEM_DADOS")
)

MONTHLY_VIEW_RULES = {
    "gold_monthly_ranking": (
        *not_null(*GOLD_KEY, "total_pago", EXECUTION_RATE, "posicao_ranking"),
        *minimum(0, "total_pago", "total_empenhado", EXECUTION_RATE),
        *minimum(1, "posicao_ranking"),
        RelationshipRule(MINISTRY, parent=SILVER, parent_column=MINISTRY),
    ),
    "gold_restos_flag": (
        *not_null(
            *GOLD_KEY, "total_restos_inscritos", CARRY_OVER_RATIO, "flag_alerta_restos"
        ),
        *minimum(0, "total_restos_inscritos", "total_restos_pagos", CARRY_OVER_RATIO),
        accepted_values("flag_alerta_restos", ("CRITICO", "NORMAL", "SEM_DADOS")),
    ),
    "gold_efficiency_class": (
        *not_null(*GOLD_KEY, "classificacao_eficiencia"),
        *minimum(0, "total_empenhado", "total_liquidado", "total_pago"),
        EFFICIENCY_LABELS,
    ),
    "gold_cross_alert": (
        *not_null(*GOLD_KEY, "motivo_alerta", "nivel_criticidade"),
        *minimum(0, EXECUTION_RATE, CARRY_OVER_RATIO),
        accepted_values("nivel_criticidade", ("CRITICO", "ALTO", "MEDIO")),
    ),
}

REPORT_RULES = {
    "report_ranking": (
        *not_null(MINISTRY_NAME, "total_pago", "taxa_execucao", "ranking_pago"),
        *minimum(0, "total_pago", "total_empenhado", "taxa_execucao"),
        *minimum(1, "ranking_pago"),
        RelationshipRule(MINISTRY_NAME, parent=SILVER, parent_column=MINISTRY),
    ),
    "report_restos": (
        *not_null(
            MINISTRY_NAME, "total_restos_acumulados", "percentual_empenhado_restos"
        ),
        *minimum(0, "total_restos_acumulados", "percentual_empenhado_restos"),
        accepted_values(
            "nivel_risco", ("Risco Extremo", "Risco Alto", "Risco Médio", "Risco Baixo")
        ),
    ),
    "report_execucao": (
        *not_null(MINISTRY_NAME, "taxa_execucao_media"),
        *minimum(
            0, "media_empenhado_mensal", "media_pago_mensal", "taxa_execucao_media"
        ),
        *minimum(MIN_MONTHS, "meses_com_dados"),
        accepted_values(
            "classificacao_eficiencia",
            ("Excelente", "Bom", "Regular", "Ruim", "Crítico"),
        ),
    ),
    "report_alertas": (
        *not_null(MINISTRY_NAME, "orgao_vinculado", "mes_critico"),
        *minimum(0, "empenhado_mes"),
        *minimum(ALERT_THRESHOLD, "percentual_restos"),
        accepted_values(
            "nivel_critico",
            ("🚨 CRÍTICO ABSOLUTO", "🔴 ALERTA MÁXIMO", "🟠 ALERTA MODERADO"),
        ),
        accepted_values(
            "acao_recomendada",
            (
                "Revisão urgente: restos maiores que empenhos",
                "Necessário plano de quitação imediato",
                "Acompanhamento semanal obrigatório",
            ),
        ),
    ),
}


def check_silver(
    silver: DataFrame, rules: Sequence[Rule] = SILVER_RULES
) -> QualityReport:
    """Run the silver table's tests in a single scan."""
    return run_suites({SILVER: (silver, rules)})


def check_monthly_views(
    gold: DataFrame, silver: DataFrame, names: Iterable[str] = MONTHLY_VIEWS
) -> QualityReport:
    """Run the tests for the named views (all four by default). ``gold`` should be stored or materialized."""
    suites = _select_suites(MONTHLY_VIEW_RULES, names)
    return run_suites(
        {name: (MONTHLY_VIEWS[name](gold), rules) for name, rules in suites.items()},
        {SILVER: silver},
    )


def check_reports(
    published: Mapping[str, DataFrame], silver: DataFrame
) -> QualityReport:
    """Run the tests for the given dashboard reports against their published tables."""
    suites = _select_suites(REPORT_RULES, published)
    return run_suites(
        {name: (published[name], rules) for name, rules in suites.items()},
        {SILVER: silver},
    )


def _select_suites(
    suites: Mapping[str, Sequence[Rule]], names: Iterable[str]
) -> dict[str, Sequence[Rule]]:
    names = list(names)
    if unknown := set(names) - set(suites):
        raise ValueError(
            f"unknown models {sorted(unknown)}; choose from {list(suites)}"
        )
    return {name: suites[name] for name in names}
