"""The reports in DuckDB's SQL, for the tests to compare with."""

from __future__ import annotations

from erario.functions.crosscheck import mean, percentage, total, total_or_zero
from erario.silver.crosscheck import MERGED_TABLE

# The condition under which a typed row fails each test, by column and rule.
SILVER_FAILURE_CONDITIONS = {
    ("orgao_subordinado_cod", "not_null"): "orgao_subordinado_cod IS NULL",
    ("mes_ano_dt", "not_null"): "mes_ano_dt IS NULL",
    ("orgao_superior", "not_null"): "orgao_superior IS NULL",
    ("valor_pago", "not_null"): "valor_pago IS NULL",
    ("dt_carga_silver", "not_null"): "dt_carga_silver IS NULL",
    ("valor_pago", "non_negative"): "coalesce(valor_pago, 0) < 0",
    ("valor_empenhado", "non_negative"): "coalesce(valor_empenhado, 0) < 0",
}

PAYMENT_RANKING = f"""
WITH ministries AS (
    SELECT orgao_superior AS nome_ministerio, count(DISTINCT orgao_subordinado) AS qtd_orgaos_vinculados,
        {total("valor_empenhado")} AS total_empenhado, {total("valor_liquidado")} AS total_liquidado,
        {total("valor_pago")} AS total_pago, {total("restos_a_pagar_inscritos")} AS total_restos,
        (SELECT sum(valor_pago) FROM despesas_silver WHERE valor_pago > 0) AS all_payments
    FROM despesas_silver GROUP BY orgao_superior
)
SELECT * EXCLUDE (all_payments), {percentage("total_pago", "all_payments")} AS percentual_do_total,
    rank() OVER (ORDER BY total_pago DESC) AS ranking_pago,
    {percentage("total_pago", "total_empenhado")} AS taxa_execucao
FROM ministries WHERE total_pago > 0
"""

CARRY_OVER_RISK = f"""
SELECT *,
    CASE WHEN percentual_empenhado_restos > 50 THEN 'Risco Extremo'
         WHEN percentual_empenhado_restos > 30 THEN 'Risco Alto'
         WHEN percentual_empenhado_restos > 15 THEN 'Risco Médio' ELSE 'Risco Baixo' END AS nivel_risco,
    rank() OVER (ORDER BY total_restos_acumulados DESC) AS ranking_divida
FROM (
    SELECT orgao_superior AS nome_ministerio, count(DISTINCT orgao_subordinado) AS orgaos_com_restos,
        {total("restos_a_pagar_inscritos")} AS total_restos_acumulados, {total("valor_empenhado")} AS total_empenhado,
        {percentage("sum(restos_a_pagar_inscritos)", "sum(valor_empenhado)")} AS percentual_empenhado_restos,
        min(mes_ano_dt) AS primeiro_mes_restos, max(mes_ano_dt) AS ultimo_mes_restos
    FROM despesas_silver WHERE restos_a_pagar_inscritos > 0 GROUP BY orgao_superior
)
"""

_MONTHLY_STAGES = f"""
SELECT orgao_superior, mes_ano_dt, sum(valor_empenhado) AS committed, sum(valor_pago) AS paid,
    {percentage("sum(valor_pago)", "sum(valor_empenhado)")} AS execucao_mensal,
    {percentage("sum(valor_liquidado)", "sum(valor_empenhado)")} AS liquidacao_mensal,
    {percentage("sum(valor_pago)", "sum(valor_liquidado)")} AS eficiencia_pagamento,
    {percentage("sum(restos_a_pagar_inscritos)", "sum(valor_empenhado)")} AS percentual_restos
FROM despesas_silver GROUP BY orgao_superior, mes_ano_dt
"""

STAGE_RATIOS = f"SELECT * EXCLUDE (committed, paid) FROM ({_MONTHLY_STAGES})"

BUDGET_EXECUTION = f"""
SELECT orgao_superior AS nome_ministerio, count(mes_ano_dt) AS meses_com_dados,
    {mean("committed")} AS media_empenhado_mensal, {mean("paid")} AS media_pago_mensal,
    {mean("execucao_mensal")} AS taxa_execucao_media, {mean("eficiencia_pagamento")} AS eficiencia_pagamento_media,
    max(execucao_mensal) AS melhor_execucao_mensal, min(execucao_mensal) AS pior_execucao_mensal,
    CASE WHEN sum(execucao_mensal - 80) >= 0 THEN 'Excelente' WHEN sum(execucao_mensal - 60) >= 0 THEN 'Bom'
         WHEN sum(execucao_mensal - 40) >= 0 THEN 'Regular' WHEN sum(execucao_mensal - 20) >= 0 THEN 'Ruim'
         ELSE 'Crítico' END AS classificacao_eficiencia
FROM ({_MONTHLY_STAGES}) GROUP BY orgao_superior HAVING meses_com_dados >= 6
"""


def _alerts_sql(silver: str) -> str:
    return f"""
    SELECT *, 1 + (percentual_restos > 50)::INT + (percentual_restos > 100)::INT AS level FROM (
        SELECT orgao_superior AS nome_ministerio, orgao_subordinado AS orgao_vinculado, mes_ano_dt AS mes_critico,
            {total("valor_empenhado")} AS empenhado_mes, {total("restos_a_pagar_inscritos")} AS restos_mes,
            {percentage("sum(restos_a_pagar_inscritos)", "sum(valor_empenhado)")} AS percentual_restos,
            count(*) FILTER (valor_empenhado < 0) AS qtd_empenhos_negativos
        FROM {silver} GROUP BY 1, 2, 3
    ) WHERE percentual_restos > 25"""


# What the alert report says at levels 1, 2 and 3.
ALERT_LEVELS = ["🟠 ALERTA MODERADO", "🔴 ALERTA MÁXIMO", "🚨 CRÍTICO ABSOLUTO"]
ALERT_ACTIONS = [
    "Acompanhamento semanal obrigatório",
    "Necessário plano de quitação imediato",
    "Revisão urgente: restos maiores que empenhos",
]

CRITICAL_ALERTS = f"""
SELECT * EXCLUDE (level), {ALERT_LEVELS}[level] AS nivel_critico, {ALERT_ACTIONS}[level] AS acao_recomendada,
    rank() OVER (ORDER BY percentual_restos DESC) AS ranking_criticidade
FROM ({_alerts_sql("despesas_silver")})
"""

CONTROL_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, {total_or_zero(column)} AS control_total FROM ({report})"
    for name, report, column in (
        ("report_ranking", PAYMENT_RANKING, "total_pago"),
        ("report_restos", CARRY_OVER_RISK, "total_restos_acumulados"),
        ("report_execucao", BUDGET_EXECUTION, "media_pago_mensal"),
        ("report_alertas", CRITICAL_ALERTS, "restos_mes"),
    )
)


def _release_sql(candidate: str, condition: str) -> str:
    return f"""(
    WITH source AS (FROM despesas_silver WHERE {condition}),
    ranking AS (SELECT sum(valor_pago) AS paid FROM source GROUP BY orgao_superior HAVING paid > 0),
    tested AS (
        SELECT count(*) AS source_rows,
            {" + ".join(f"(count(*) FILTER ({fails}) > 0)::INT" for fails in SILVER_FAILURE_CONDITIONS.values())} AS failed_tests
        FROM source
    )
    SELECT '{candidate}' AS candidate, source_rows,
        (SELECT count(*) FROM despesas_silver) - source_rows AS quarantined_rows,
        failed_tests, CASE failed_tests WHEN 0 THEN 'published' ELSE 'blocked' END AS status,
        CASE failed_tests WHEN 0 THEN (SELECT count(*) FROM ranking) END AS published_ministries,
        CASE failed_tests WHEN 0 THEN (SELECT {total_or_zero("paid")} FROM ranking) END AS published_total_pago
    FROM tested)"""


RELEASES = f"""
{_release_sql("stored", "true")} UNION ALL {_release_sql("screened", "NOT (" + " OR ".join(SILVER_FAILURE_CONDITIONS.values()) + ")")}
"""

SCORECARD = f"""
WITH alerts AS (
    SELECT nome_ministerio, count(*) AS n, count(*) FILTER (percentual_restos > 100) AS n_critical,
        min(ranking_criticidade) AS best
    FROM ({CRITICAL_ALERTS}) GROUP BY ALL
)
SELECT orgao_superior AS nome_ministerio, total_pago, percentual_do_total, ranking_pago, total_restos_acumulados,
    nivel_risco, ranking_divida, taxa_execucao_media, classificacao_eficiencia, coalesce(n, 0) AS qtd_alertas,
    coalesce(n_critical, 0) AS qtd_alertas_criticos, best AS melhor_ranking_criticidade
FROM (SELECT DISTINCT orgao_superior FROM despesas_silver)
LEFT JOIN ({PAYMENT_RANKING}) ranking ON ranking.nome_ministerio IS NOT DISTINCT FROM orgao_superior
LEFT JOIN ({CARRY_OVER_RISK}) risk ON risk.nome_ministerio IS NOT DISTINCT FROM orgao_superior
LEFT JOIN ({BUDGET_EXECUTION}) execution ON execution.nome_ministerio IS NOT DISTINCT FROM orgao_superior
LEFT JOIN alerts ON alerts.nome_ministerio IS NOT DISTINCT FROM orgao_superior
"""

_ALERT_KEY = ("nome_ministerio", "orgao_vinculado", "mes_critico")
ALERT_CHANGES = f"""
SELECT {", ".join(f"coalesce(earlier.{name}, later.{name}) AS {name}" for name in _ALERT_KEY)},
    CASE WHEN earlier.level IS NULL THEN 'opened' WHEN later.level IS NULL THEN 'closed'
         WHEN later.level > earlier.level THEN 'raised' ELSE 'lowered' END AS change,
    earlier.percentual_restos AS percentual_antes, later.percentual_restos AS percentual_depois
FROM ({_alerts_sql("despesas_silver")}) earlier FULL JOIN ({_alerts_sql(f"({MERGED_TABLE})")}) later
    ON {" AND ".join(f"earlier.{name} IS NOT DISTINCT FROM later.{name}" for name in _ALERT_KEY)}
WHERE earlier.level IS DISTINCT FROM later.level
"""
