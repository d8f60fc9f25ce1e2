"""DuckDB reference queries that give tests the expected output of each stream once all input is processed."""

from __future__ import annotations

from erario.functions.crosscheck import amount, month, percentage, trimmed
from erario.gold.crosscheck import TOTALS
from erario.plans.crosscheck import DELIVERED_ROWS
from erario.schemas import AMOUNT_COLUMNS
from erario.silver.crosscheck import CLEAN_ROWS, KEY, BUSINESS_COLUMN_LIST, winners

LAST_DELIVERED_STATEMENTS_SQL = (
    f"SELECT {BUSINESS_COLUMN_LIST}, arquivo_origem FROM {winners(DELIVERED_ROWS)}"
)

LIVE_STATEMENTS_SQL = f"""
SELECT {BUSINESS_COLUMN_LIST}, linha_id, arquivo_origem, count(*) OVER same_key AS n_deliveries
FROM ({CLEAN_ROWS}) WINDOW same_key AS (PARTITION BY {KEY}) QUALIFY linha_id = max(linha_id) OVER same_key
"""

LIVE_TOTALS_SQL = f"""
SELECT mes_ano_dt, orgao_superior, {TOTALS}, count(*) AS qtd_orgaos_subordinados
FROM {winners()} WHERE orgao_superior IS NOT NULL GROUP BY ALL
"""

RAISED_ALERTS_SQL = f"""
WITH shares AS (SELECT *, {percentage("restos_a_pagar_inscritos", "valor_empenhado")} AS share FROM ({CLEAN_ROWS})),
raised AS (
    SELECT {KEY}, min(linha_id) AS first_alert_id, max(share) AS pior_percentual
    FROM shares WHERE share > 25 GROUP BY ALL
)
SELECT raised.*, share AS percentual_atual, CASE WHEN share > 25 THEN 'open' ELSE 'cleared' END AS status
FROM raised JOIN shares USING ({KEY}) QUALIFY linha_id = max(linha_id) OVER (PARTITION BY {KEY})
"""

LOAD_QUALITY_SQL = f"""
SELECT *, {percentage("n_usable", "n_rows")} AS pct_usable FROM (
    SELECT dt_carga_bronze::DATE AS load_day, count(*) AS n_rows,
        count(*) FILTER (orgao_subordinado_cod IS NULL) AS n_missing_code,
        count(*) FILTER ({month("mes_ano")} IS NULL) AS n_bad_month,
        count(*) FILTER ({" OR ".join(f"({name} IS NOT NULL AND {amount(name)} IS NULL)" for name in AMOUNT_COLUMNS)})
            AS n_bad_amount,
        count(*) FILTER (orgao_subordinado_cod IS NOT NULL AND {month("mes_ano")} IS NOT NULL) AS n_usable
    FROM despesas_bronze GROUP BY ALL
)
"""

DELIVERY_SESSIONS_SQL = f"""
WITH loads AS (
    SELECT {trimmed("orgao_superior_descricao")} AS orgao_superior, dt_carga_bronze AS loaded, count(*) AS n
    FROM despesas_bronze WHERE orgao_superior IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT *, epoch_us(loaded) - epoch_us(lag(loaded) OVER (PARTITION BY orgao_superior ORDER BY loaded)) AS gap
    FROM loads
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 90000000000) OVER (PARTITION BY orgao_superior ORDER BY loaded) AS stretch
    FROM gaps
)
SELECT orgao_superior, min(loaded) AS first_load, max(loaded) AS last_load, sum(n)::BIGINT AS n_rows,
    first(gap ORDER BY loaded) // 1000000 AS silence_seconds,
    CASE WHEN silence_seconds > 176400 THEN 'error' WHEN silence_seconds IS NOT NULL THEN 'warn' END AS silence_status
FROM numbered GROUP BY orgao_superior, stretch
"""

DISTINCT_RECORDS_SQL = (
    "SELECT DISTINCT registro_id, linha, dt_carga_bronze FROM despesas_bronze_json"
)
