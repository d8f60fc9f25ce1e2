"""DuckDB reference queries that the tests use to cross-check the exact (non-approximate) analyses."""

from __future__ import annotations

from erario.functions.crosscheck import money, percentage, total, total_or_zero
from erario.gold.crosscheck import TOTALS
from erario.silver.crosscheck import KEY

_ROWS_WITH_BUSINESS_KEY = "(FROM despesas_silver WHERE orgao_subordinado_cod IS NOT NULL AND mes_ano_dt IS NOT NULL)"


def _percentage_if_positive(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} > 0 THEN {percentage(numerator, denominator)} END"


EFFICIENCY_SCORES = f"""
WITH rates AS (
    SELECT orgao_superior, {total("valor_empenhado")} AS total_empenhado,
        {_percentage_if_positive("sum(valor_pago)", "sum(valor_empenhado)")} AS taxa_execucao,
        {_percentage_if_positive("coalesce(sum(restos_a_pagar_inscritos), 0)", "sum(valor_empenhado)")} AS percentual_restos
    FROM despesas_silver WHERE orgao_superior IS NOT NULL GROUP BY orgao_superior
),
scores AS (
    SELECT *, CASE WHEN taxa_execucao IS NOT NULL THEN CAST(round(
        0.7 * least(100, greatest(0, taxa_execucao)) + 0.3 * (100 - least(100, greatest(0, percentual_restos))), 2
    ) AS DECIMAL(30,2)) END AS score_eficiencia
    FROM rates
)
SELECT *,
    CASE WHEN score_eficiencia >= 80 THEN 'ALTA' WHEN score_eficiencia >= 50 THEN 'MEDIA'
         WHEN score_eficiencia >= 0 THEN 'BAIXA' ELSE 'SEM_DADOS' END AS classificacao,
    CASE WHEN score_eficiencia IS NOT NULL THEN rank() OVER (ORDER BY score_eficiencia DESC NULLS LAST) END AS posicao
FROM scores
"""

LOWEST_EXECUTION = f"""
SELECT *, rank() OVER (PARTITION BY ano ORDER BY taxa_execucao) AS posicao
FROM (
    SELECT year(mes_ano_dt)::INT AS ano, orgao_superior, count(DISTINCT mes_ano_dt) AS meses_com_dados,
        {total("valor_empenhado")} AS total_empenhado, {total("valor_pago")} AS total_pago,
        {percentage("sum(valor_pago)", "sum(valor_empenhado)")} AS taxa_execucao
    FROM despesas_silver WHERE mes_ano_dt IS NOT NULL AND orgao_superior IS NOT NULL GROUP BY 1, 2
)
WHERE total_empenhado > 0 AND total_pago IS NOT NULL AND meses_com_dados >= 6
QUALIFY posicao <= 10
"""

SPENDING_ROLLUP = f"""
SELECT CASE grouping(ano, orgao_superior, orgao_subordinado_cod)
        WHEN 0 THEN 'orgao' WHEN 1 THEN 'ministerio' WHEN 3 THEN 'ano' ELSE 'total' END AS nivel,
    ano, orgao_superior, orgao_subordinado_cod, {TOTALS},
    count(DISTINCT orgao_subordinado_cod) AS qtd_orgaos_subordinados,
    {percentage("sum(valor_pago)", "sum(valor_empenhado)")} AS taxa_execucao
FROM (SELECT *, year(mes_ano_dt)::INT AS ano FROM despesas_silver)
GROUP BY ROLLUP (ano, orgao_superior, orgao_subordinado_cod) HAVING count(*) > 0
"""

TOP_BODIES_BY_CARRY_OVER = f"""
SELECT * EXCLUDE (ministry_total), {money("total_restos_inscritos - total_restos_pagos")} AS saldo,
    {percentage("total_restos_inscritos", "ministry_total")} AS percentual_do_ministerio,
    (row_number() OVER (PARTITION BY orgao_superior ORDER BY total_restos_inscritos DESC, orgao_subordinado_cod))::INT
        AS posicao
FROM (
    SELECT orgao_superior, orgao_subordinado_cod, {total("restos_a_pagar_inscritos")} AS total_restos_inscritos,
        {total_or_zero("restos_a_pagar_pagos")} AS total_restos_pagos,
        sum(sum(restos_a_pagar_inscritos)) OVER (PARTITION BY orgao_superior) AS ministry_total
    FROM despesas_silver
    WHERE restos_a_pagar_inscritos > 0 AND orgao_superior IS NOT NULL AND orgao_subordinado_cod IS NOT NULL
    GROUP BY 1, 2
)
QUALIFY posicao <= 5
"""

OVER_EXECUTION = f"""
SELECT orgao_subordinado_cod, ano, total_empenhado, total_pago, {money("total_pago - total_empenhado")} AS excesso,
    {_percentage_if_positive("total_pago", "total_empenhado")} AS taxa_execucao, qtd_empenhos_negativos, total_anulado
FROM (
    SELECT orgao_subordinado_cod, year(mes_ano_dt)::INT AS ano, {total_or_zero("valor_empenhado")} AS total_empenhado,
        {total_or_zero("valor_pago")} AS total_pago, count(*) FILTER (valor_empenhado < 0) AS qtd_empenhos_negativos,
        {total_or_zero("least(valor_empenhado, 0)")} AS total_anulado
    FROM {_ROWS_WITH_BUSINESS_KEY} GROUP BY 1, 2
)
WHERE total_pago > total_empenhado
"""

SPENDING_CONCENTRATION = f"""
SELECT * EXCLUDE (grand_total), {percentage("total_pago", "grand_total")} AS percentual_do_total,
    {percentage("pago_acumulado", "grand_total")} AS percentual_acumulado
FROM (
    SELECT *, rank() OVER (ORDER BY total_pago DESC) AS ranking_pago,
        {money("sum(total_pago) OVER (ORDER BY total_pago DESC)")} AS pago_acumulado,
        sum(total_pago) OVER () AS grand_total
    FROM (SELECT orgao_subordinado_cod, {total("valor_pago")} AS total_pago FROM despesas_silver GROUP BY 1)
    WHERE orgao_subordinado_cod IS NOT NULL AND total_pago > 0
)
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT orgao_subordinado_cod AS code, orgao_superior, orgao_subordinado
    FROM despesas_silver WHERE orgao_subordinado_cod <> ''
),
links AS (SELECT DISTINCT a.code, b.code AS other FROM named a JOIN named b USING (orgao_superior, orgao_subordinado)),
reachable (code, other) AS (
    SELECT code, code FROM named
    UNION
    SELECT reachable.code, links.other FROM reachable JOIN links ON links.code = reachable.other
),
members AS (
    SELECT code AS orgao_subordinado_cod, min(other) AS group_code, count(*) AS group_size FROM reachable GROUP BY code
)
SELECT members.*, {money("sum(sum(valor_pago)) OVER (PARTITION BY group_code)")} AS group_total_pago
FROM members JOIN despesas_silver USING (orgao_subordinado_cod) GROUP BY 1, 2, 3
"""

YEAR_TO_DATE = f"""
WITH accumulated AS (
    SELECT keys.*, {total_or_zero("valor_empenhado")} AS empenhado_acumulado,
        {total_or_zero("valor_pago")} AS pago_acumulado
    FROM (SELECT DISTINCT {KEY} FROM {_ROWS_WITH_BUSINESS_KEY}) keys
    JOIN despesas_silver earlier ON earlier.orgao_subordinado_cod = keys.orgao_subordinado_cod
        AND year(earlier.mes_ano_dt) = year(keys.mes_ano_dt) AND earlier.mes_ano_dt <= keys.mes_ano_dt
    GROUP BY 1, 2
),
rates AS (SELECT *, {_percentage_if_positive("pago_acumulado", "empenhado_acumulado")} AS taxa_acumulada FROM accumulated)
SELECT rates.*, earlier.taxa_acumulada AS taxa_ano_anterior
FROM rates LEFT JOIN rates earlier ON earlier.orgao_subordinado_cod = rates.orgao_subordinado_cod
    AND earlier.mes_ano_dt = rates.mes_ano_dt - INTERVAL 12 MONTH
"""

CARRY_OVER_BALANCE = f"""
WITH RECURSIVE months AS (
    SELECT {KEY}, {total_or_zero("restos_a_pagar_inscritos")} AS inscritos,
        {total_or_zero("restos_a_pagar_pagos")} AS pagos,
        row_number() OVER (PARTITION BY orgao_subordinado_cod ORDER BY mes_ano_dt) AS step
    FROM {_ROWS_WITH_BUSINESS_KEY} GROUP BY 1, 2
),
walk AS (
    SELECT *, {money("inscritos - pagos")} AS balance FROM months WHERE step = 1
    UNION ALL
    SELECT months.*, {money("greatest(walk.balance, 0) + months.inscritos - months.pagos")}
    FROM walk JOIN months ON months.orgao_subordinado_cod = walk.orgao_subordinado_cod AND months.step = walk.step + 1
)
SELECT {KEY}, inscritos, pagos, {money("greatest(balance, 0)")} AS saldo,
    {money("greatest(-balance, 0)")} AS pago_sem_saldo
FROM walk
"""

ALERT_STREAKS = f"""
WITH months AS (
    SELECT orgao_subordinado_cod, date_trunc('month', mes_ano_dt)::DATE AS month,
        sum(restos_a_pagar_inscritos) AS carried,
        {percentage("sum(restos_a_pagar_inscritos)", "sum(valor_empenhado)")} AS share
    FROM {_ROWS_WITH_BUSINESS_KEY} GROUP BY 1, 2
),
alerts AS (
    SELECT *, (lag(month) OVER in_order) IS DISTINCT FROM month - INTERVAL 1 MONTH AS opens
    FROM months WHERE share > 25 WINDOW in_order AS (PARTITION BY orgao_subordinado_cod ORDER BY month)
)
SELECT orgao_subordinado_cod, primeiro_mes, max(month) AS ultimo_mes, count(*)::INT AS qtd_meses,
    max(share) AS pior_percentual, {total("carried")} AS total_restos
FROM (
    SELECT *, max(month) FILTER (opens) OVER (PARTITION BY orgao_subordinado_cod ORDER BY month) AS primeiro_mes
    FROM alerts
)
GROUP BY 1, 2 HAVING qtd_meses >= 3
"""

PAYMENT_ANOMALIES = f"""
WITH months AS (
    SELECT {KEY}, {total("valor_pago")} AS pago FROM {_ROWS_WITH_BUSINESS_KEY} WHERE valor_pago IS NOT NULL GROUP BY 1, 2
    QUALIFY count(*) OVER (PARTITION BY orgao_subordinado_cod) >= 12
),
centres AS (
    SELECT orgao_subordinado_cod,
        CAST((sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) * 0.5 AS DECIMAL(32,3)) AS centre
    FROM (SELECT orgao_subordinado_cod, list_sort(list(pago)) AS sorted FROM months GROUP BY 1)
),
spreads AS (
    SELECT orgao_subordinado_cod, centre,
        (sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) * 0.5 AS spread
    FROM (
        SELECT orgao_subordinado_cod, centre, list_sort(list(abs(pago - centre))) AS sorted
        FROM months JOIN centres USING (orgao_subordinado_cod) GROUP BY 1, 2
    )
)
SELECT {KEY}, pago, centre::DOUBLE AS mediana, spread::DOUBLE AS desvio,
    (pago - centre)::DOUBLE / spread::DOUBLE AS score
FROM months JOIN spreads USING (orgao_subordinado_cod) WHERE spread > 0 AND abs(pago - centre) > 5 * spread
"""

AUDIT_SAMPLE = f"""
FROM (
    SELECT orgao_superior, {KEY}, sha256(orgao_subordinado_cod || '|' || strftime(mes_ano_dt, '%Y-%m-%d')) AS ticket,
        count(*) OVER (PARTITION BY orgao_superior) AS n_units, {total("valor_pago")} AS total_pago
    FROM {_ROWS_WITH_BUSINESS_KEY} WHERE orgao_superior IS NOT NULL GROUP BY 1, 2, 3
)
QUALIFY row_number() OVER (PARTITION BY orgao_superior ORDER BY ticket) <= ceil(n_units / 50)
"""
