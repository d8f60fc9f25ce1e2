"""The quality checks in DuckDB's SQL, for the tests to compare with."""

from __future__ import annotations

from erario.functions.crosscheck import ascii_lower, figures, money, total, trimmed
from erario.gold.crosscheck import (
    CARRY_OVER_FLAGS,
    CROSS_ALERTS,
    EFFICIENCY_CLASSES,
    MONTHLY_RANKING,
)
from erario.reports.crosscheck import (
    ALERT_ACTIONS,
    ALERT_LEVELS,
    BUDGET_EXECUTION,
    CARRY_OVER_RISK,
    CRITICAL_ALERTS,
    PAYMENT_RANKING,
    SILVER_FAILURE_CONDITIONS,
)

_STATUS = "CASE WHEN failing_rows > 0 THEN 'fail' ELSE 'pass' END AS status"

SILVER_TEST_RESULTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{rule}' AS rule, count(*) AS rows_checked,
        count(*) FILTER ({fails}) AS failing_rows, {_STATUS} FROM despesas_silver"""
    for (column, rule), fails in SILVER_FAILURE_CONDITIONS.items()
)

FAILING_ROWS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{rule}' AS rule, orgao_subordinado_cod, mes_ano_dt, orgao_superior,
        valor_empenhado, valor_pago, dt_carga_silver, arquivo_origem FROM despesas_silver WHERE {fails}"""
    for (column, rule), fails in SILVER_FAILURE_CONDITIONS.items()
)


def _test_results_sql(
    model: str, filled: str, not_negative: str, *others: tuple[str, str, str]
) -> str:
    tests = [
        *((column, "not_null", "IS NULL") for column in filled.split()),
        *((column, "minimum", "< 0") for column in not_negative.split()),
        *others,
    ]
    return " UNION ALL ".join(
        f"""SELECT '{model}' AS model, '{column}' AS column_name, '{rule}' AS rule, count(*) AS rows_checked,
            count(*) FILTER ({column} {fails}) AS failing_rows, {_STATUS} FROM {model}"""
        for column, rule, fails in tests
    )


def _accepted_values_check(column: str, *labels: str) -> tuple[str, str, str]:
    return column, "accepted_values", f"NOT IN {labels}"


_UNKNOWN_MINISTRY = "NOT IN (SELECT orgao_superior FROM despesas_silver WHERE orgao_superior IS NOT NULL)"

_VIEW_TEST_QUERIES = (
    _test_results_sql(
        "gold_monthly_ranking",
        "orgao_superior mes_ano_dt total_pago taxa_execucao_pct posicao_ranking",
        "total_pago taxa_execucao_pct total_empenhado",
        ("posicao_ranking", "minimum", "< 1"),
        ("orgao_superior", "relationship", _UNKNOWN_MINISTRY),
    ),
    _test_results_sql(
        "gold_restos_flag",
        "orgao_superior mes_ano_dt total_restos_inscritos proporcao_restos_pct flag_alerta_restos",
        "total_restos_inscritos total_restos_pagos proporcao_restos_pct",
        _accepted_values_check("flag_alerta_restos", "CRITICO", "NORMAL", "SEM_DADOS"),
    ),
    _test_results_sql(
        "gold_efficiency_class",
        "orgao_superior mes_ano_dt classificacao_eficiencia",
        "total_empenhado total_liquidado total_pago",
        _accepted_values_check(
            "classificacao_eficiencia", "ALTA", "MEDIA", "BAIXA", "SEM_DADOS"
        ),
    ),
    _test_results_sql(
        "gold_cross_alert",
        "orgao_superior mes_ano_dt motivo_alerta nivel_criticidade",
        "taxa_execucao_pct proporcao_restos_pct",
        _accepted_values_check("nivel_criticidade", "CRITICO", "ALTO", "MEDIO"),
    ),
)

MONTHLY_VIEW_TEST_RESULTS = f"""
WITH gold_monthly_ranking AS ({MONTHLY_RANKING}), gold_restos_flag AS ({CARRY_OVER_FLAGS}),
    gold_efficiency_class AS ({EFFICIENCY_CLASSES}), gold_cross_alert AS ({CROSS_ALERTS})
SELECT * EXCLUDE (rows_checked) FROM ({" UNION ALL ".join(_VIEW_TEST_QUERIES)})
"""

_REPORT_TEST_QUERIES = (
    _test_results_sql(
        "report_ranking",
        "nome_ministerio total_pago taxa_execucao ranking_pago",
        "total_pago total_empenhado taxa_execucao",
        ("ranking_pago", "minimum", "< 1"),
        (
            "nome_ministerio",
            "relationship",
            f"IS NOT NULL AND nome_ministerio {_UNKNOWN_MINISTRY}",
        ),
    ),
    _test_results_sql(
        "report_restos",
        "nome_ministerio total_restos_acumulados percentual_empenhado_restos",
        "total_restos_acumulados percentual_empenhado_restos",
        _accepted_values_check(
            "nivel_risco", "Risco Extremo", "Risco Alto", "Risco Médio", "Risco Baixo"
        ),
    ),
    _test_results_sql(
        "report_execucao",
        "nome_ministerio taxa_execucao_media",
        "media_empenhado_mensal media_pago_mensal taxa_execucao_media",
        ("meses_com_dados", "minimum", "< 6"),
        _accepted_values_check(
            "classificacao_eficiencia", "Excelente", "Bom", "Regular", "Ruim", "Crítico"
        ),
    ),
    _test_results_sql(
        "report_alertas",
        "nome_ministerio orgao_vinculado mes_critico",
        "empenhado_mes",
        ("percentual_restos", "minimum", "< 25"),
        _accepted_values_check("nivel_critico", *ALERT_LEVELS),
        _accepted_values_check("acao_recomendada", *ALERT_ACTIONS),
    ),
)

REPORT_TEST_RESULTS = f"""
WITH report_ranking AS ({PAYMENT_RANKING}), report_restos AS ({CARRY_OVER_RISK}),
    report_execucao AS ({BUDGET_EXECUTION}), report_alertas AS ({CRITICAL_ALERTS})
{" UNION ALL ".join(_REPORT_TEST_QUERIES)}
"""

INVALID_GRADES = f"""
SELECT classificacao_eficiencia AS offending_value, count(*) AS n_rows
FROM ({BUDGET_EXECUTION}) WHERE offending_value NOT IN ('ALTA', 'MEDIA', 'BAIXA', 'SEM_DADOS') GROUP BY ALL
"""

FRESHNESS = """
SELECT checked_at, newest_load, (epoch_us(checked_at) - epoch_us(newest_load)) // 1000000 AS age_seconds,
    CASE WHEN age_seconds <= 90000 THEN 'pass' WHEN age_seconds <= 176400 THEN 'warn' ELSE 'error' END AS status
FROM (
    SELECT moment::TIMESTAMP AS checked_at, (SELECT max(dt_carga_silver) FROM despesas_silver) AS newest_load
    FROM unnest(['2026-02-01 03:00:00', '2026-02-01 03:00:01', '2026-02-02 03:00:00', '2026-02-02 03:00:01']) t(moment)
)
"""

ORPHAN_VALUES = " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, {trimmed(delivered)} AS missing_value, count(*) AS n_rows,
        min(linha_id) AS first_linha_id
    FROM despesas_bronze
    WHERE missing_value IS NOT NULL
        AND missing_value NOT IN (SELECT {stored} FROM despesas_silver WHERE {stored} IS NOT NULL)
    GROUP BY missing_value"""
    for relation, delivered, stored in (
        ("ministry", "orgao_superior_descricao", "orgao_superior"),
        ("code", "orgao_subordinado_cod", "orgao_subordinado_cod"),
    )
)

DUPLICATE_SILVER_KEYS = f"""
SELECT orgao_subordinado_cod, mes_ano_dt, count(*) AS n_rows, count(DISTINCT {figures("stored")}) AS n_versions,
    {total("valor_pago")} AS total_pago, max(valor_pago) AS max_pago,
    {money("sum(valor_pago) - max(valor_pago)")} AS excess_pago
FROM despesas_silver stored WHERE orgao_subordinado_cod IS NOT NULL AND mes_ano_dt IS NOT NULL
GROUP BY ALL HAVING n_rows > 1
"""

MISSING_MONTHS = """
WITH reported AS (
    SELECT DISTINCT orgao_subordinado_cod, date_trunc('month', mes_ano_dt)::DATE AS month
    FROM despesas_silver WHERE orgao_subordinado_cod IS NOT NULL AND mes_ano_dt IS NOT NULL
),
calendar AS (
    SELECT orgao_subordinado_cod, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM reported GROUP BY orgao_subordinado_cod
),
missing AS (
    SELECT *,
        year(month) * 12 + month(month) - row_number() OVER (PARTITION BY orgao_subordinado_cod ORDER BY month) AS run
    FROM (FROM calendar EXCEPT FROM reported)
)
SELECT orgao_subordinado_cod, min(month) AS gap_start, max(month) AS gap_end, count(*)::INT AS months_missing
FROM missing GROUP BY orgao_subordinado_cod, run
"""

_UNACCENTED = f"translate({ascii_lower('orgao_superior')}, 'áàâãéêíóôõúüçÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'aaaaeeiooouucaaaaeeiooouuc')"
NAME_VARIANTS = f"""
SELECT orgao_superior,
    first_value(orgao_superior) OVER (PARTITION BY family ORDER BY n_rows DESC, orgao_superior) AS usual_name,
    n_rows, total_pago
FROM (
    SELECT orgao_superior, {trimmed(f"regexp_replace({_UNACCENTED}, ' +', ' ', 'g')")} AS family,
        count(*) AS n_rows, {total("valor_pago")} AS total_pago
    FROM despesas_silver WHERE orgao_superior IS NOT NULL GROUP BY orgao_superior
)
QUALIFY count(*) OVER (PARTITION BY family) > 1
"""

LOAD_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, min({loaded_at}) AS oldest_load,
        max({loaded_at}) AS newest_load,
        count(*) FILTER ({loaded_at} = (SELECT max({loaded_at}) FROM {table})) AS rows_in_newest_load FROM {table}"""
    for table, loaded_at in (
        ("despesas_bronze", "dt_carga_bronze"),
        ("despesas_bronze_json", "dt_carga_bronze"),
        ("despesas_silver", "dt_carga_silver"),
    )
)
