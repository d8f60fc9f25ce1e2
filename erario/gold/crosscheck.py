"""DuckDB SQL reference queries that produce the expected results for the gold layer tests."""

from __future__ import annotations

from erario.functions.crosscheck import money, percentage, total, total_or_zero
from erario.schemas import GOLD_METRICS, CARRY_OVER_RATIO, AMOUNT_TO_TOTAL_COLUMN
from erario.silver.crosscheck import MERGED_TABLE

KEY = "mes_ano_dt, orgao_superior"
TOTALS = ", ".join(
    f"{total(amount)} AS {name}" for amount, name in AMOUNT_TO_TOTAL_COLUMN.items()
)

_CHANGE_DETECTED = """(coalesce(stored.total_pago, 0) <> coalesce(fresh.total_pago, 0)
    OR coalesce(stored.total_empenhado, 0) <> coalesce(fresh.total_empenhado, 0))"""


def aggregate(silver: str = "despesas_silver") -> str:
    return f"""
    SELECT * EXCLUDE (qtd_orgaos_subordinados),
        CASE WHEN total_empenhado > 0 THEN {percentage("total_pago", "total_empenhado")}
            ELSE 0 END AS taxa_execucao_pct,
        CASE WHEN total_pago > 0 THEN {percentage("total_restos_inscritos", "total_pago")}
            ELSE 0 END AS proporcao_restos_pct,
        qtd_orgaos_subordinados
    FROM (
        SELECT {KEY}, {TOTALS}, count(DISTINCT orgao_subordinado_cod) AS qtd_orgaos_subordinados
        FROM {silver} WHERE mes_ano_dt IS NOT NULL AND orgao_superior IS NOT NULL GROUP BY ALL
    )"""


def upserted(target_sql: str, source_sql: str) -> str:
    """Build a query for the result of upserting ``source_sql`` into ``target_sql``, with each row's merge action."""
    return f"""
    WITH stored AS ({target_sql}), fresh AS ({source_sql}),
    written AS (
        SELECT fresh.*, CASE WHEN stored.mes_ano_dt IS NULL THEN 'inserted' ELSE 'updated' END AS action
        FROM fresh LEFT JOIN stored USING ({KEY}) WHERE stored.mes_ano_dt IS NULL OR {_CHANGE_DETECTED}
    )
    FROM written UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN written USING ({KEY})
    """


MONTHLY_AGGREGATE = aggregate()
_MID_YEAR_AGGREGATE = aggregate(
    "(FROM despesas_silver WHERE dt_carga_silver < '2025-07-01')"
)

AGGREGATE_AFTER_TWO_RUNS = f"""
SELECT * EXCLUDE (action),
    CASE WHEN action = 'inserted' THEN TIMESTAMP '2026-02-01 02:00:00'
        ELSE TIMESTAMP '2025-07-01 02:00:00' END AS dt_carga_gold,
    CASE WHEN action = 'kept' THEN TIMESTAMP '2025-07-01 02:00:00'
        ELSE TIMESTAMP '2026-02-01 02:00:00' END AS dt_atualizacao_gold
FROM ({upserted(_MID_YEAR_AGGREGATE, MONTHLY_AGGREGATE)})
"""

LOAD_CHECKS = f"""
SELECT 1 AS run_no, count(*) AS row_count, max(TIMESTAMP '2025-07-01 02:00:00') AS newest_load,
    newest_load AS newest_update, count(*) AS rows_inserted, 0::BIGINT AS rows_updated
FROM ({_MID_YEAR_AGGREGATE})
UNION ALL
SELECT unnest([2, 3]), count(*), max(dt_carga_gold), max(dt_atualizacao_gold),
    unnest([count(*) FILTER (year(dt_carga_gold) = 2026), 0]),
    unnest([count(*) FILTER (dt_atualizacao_gold > dt_carga_gold), 0])
FROM ({AGGREGATE_AFTER_TWO_RUNS})
"""

_HAS_KEY = "mes_ano_dt IS NOT NULL AND orgao_superior IS NOT NULL"
_LOADED_BEFORE_CUTOFF = "coalesce(dt_carga_silver < '2025-07-01', false)"
UNAGGREGATED_PAYMENTS = f"""
SELECT *, {percentage("pago_gold", "pago_silver")} AS percentual_coberto
FROM (
    SELECT mes_ano_dt, {total_or_zero("valor_pago")} AS pago_silver,
        {total_or_zero(f"if({_HAS_KEY} AND {_LOADED_BEFORE_CUTOFF}, valor_pago, 0)")} AS pago_gold,
        {total_or_zero(f"if({_HAS_KEY}, 0, valor_pago)")} AS pago_sem_chave,
        {total_or_zero(f"if({_HAS_KEY} AND NOT {_LOADED_BEFORE_CUTOFF}, valor_pago, 0)")} AS pago_inexplicado
    FROM despesas_silver GROUP BY mes_ano_dt
)
"""


def _layer_totals(run_no: int, silver: str, recomputed: str, gold: str) -> str:
    sources = {
        "silver": (silver, "valor_pago"),
        "gold": (gold, "total_pago"),
        "gold_monthly_ranking": (recomputed, "total_pago"),
        "gold_restos_flag": (recomputed, "total_restos_inscritos"),
        "gold_efficiency_class": (recomputed, "total_liquidado"),
        "gold_cross_alert": (
            f"{recomputed} WHERE taxa_execucao_pct < 50 AND {CARRY_OVER_RATIO} > 30",
            CARRY_OVER_RATIO,
        ),
    }
    return " UNION ALL ".join(
        f"""SELECT {run_no} AS run_no, '{name}' AS object_name, count(*) AS row_count,
            {total_or_zero(column)} AS control_total FROM {relation}"""
        for name, (relation, column) in sources.items()
    )


LAYER_TOTALS = f"""
WITH merged AS ({MERGED_TABLE}), at_start AS ({MONTHLY_AGGREGATE}), recomputed AS ({aggregate("merged")}),
    refreshed AS ({upserted("FROM at_start", "FROM recomputed")})
{_layer_totals(0, "despesas_silver", "at_start", "at_start")}
UNION ALL {_layer_totals(1, "merged", "recomputed", "refreshed")}
UNION ALL {_layer_totals(2, "merged", "recomputed", "refreshed")}
"""

CHANGED_GROUPS = f"""
FROM ({MONTHLY_AGGREGATE}) JOIN (
    SELECT {KEY}, count(*) AS changed_rows FROM despesas_silver
    WHERE dt_atualizacao_silver IS NULL OR dt_atualizacao_silver >= '2026-01-01' GROUP BY ALL
) USING ({KEY})
"""

_DIFFERING = ", ".join(
    f"if(stored.{name} IS DISTINCT FROM fresh.{name}, '{name}', NULL)"
    for name in GOLD_METRICS
)
STALE_ROWS = f"""
SELECT {KEY}, CASE WHEN fresh.mes_ano_dt IS NULL THEN 'orphan' ELSE 'stale' END AS problem,
    CASE WHEN fresh.mes_ano_dt IS NOT NULL THEN concat_ws(',', {_DIFFERING}) END AS stale_columns,
    stored.total_restos_inscritos AS stored_restos_inscritos, fresh.total_restos_inscritos AS fresh_restos_inscritos,
    stored.proporcao_restos_pct AS stored_proporcao_pct, fresh.proporcao_restos_pct AS fresh_proporcao_pct
FROM ({MONTHLY_AGGREGATE}) stored LEFT JOIN ({aggregate(f"({MERGED_TABLE})")}) fresh USING ({KEY})
WHERE problem = 'orphan' OR (NOT {_CHANGE_DETECTED} AND stale_columns <> '')
"""

MONTHLY_RANKING = f"""
SELECT {KEY}, total_pago, total_empenhado, taxa_execucao_pct,
    rank() OVER (PARTITION BY mes_ano_dt ORDER BY total_pago DESC NULLS LAST) AS posicao_ranking
FROM ({MONTHLY_AGGREGATE})
"""

CARRY_OVER_FLAGS = f"""
SELECT {KEY}, total_restos_inscritos, total_restos_pagos, proporcao_restos_pct,
    CASE WHEN coalesce(total_pago, 0) <= 0 OR total_restos_inscritos IS NULL THEN 'SEM_DADOS'
         WHEN proporcao_restos_pct > 30 THEN 'CRITICO' ELSE 'NORMAL' END AS flag_alerta_restos
FROM ({MONTHLY_AGGREGATE})
"""

EFFICIENCY_CLASSES = f"""
SELECT {KEY}, total_empenhado, total_liquidado, total_pago, taxa_execucao_pct,
    CASE WHEN coalesce(total_empenhado, 0) <= 0 OR total_pago IS NULL THEN 'SEM_DADOS'
         WHEN taxa_execucao_pct >= 80 THEN 'ALTA' WHEN taxa_execucao_pct >= 50 THEN 'MEDIA'
         ELSE 'BAIXA' END AS classificacao_eficiencia
FROM ({MONTHLY_AGGREGATE})
"""

CROSS_ALERTS = f"""
SELECT {KEY}, taxa_execucao_pct, proporcao_restos_pct,
    CASE WHEN proporcao_restos_pct > 100 THEN 'CRITICO' WHEN proporcao_restos_pct > 50 THEN 'ALTO'
         ELSE 'MEDIO' END AS nivel_criticidade,
    'Execução de ' || taxa_execucao_pct || '% com restos a pagar de ' || proporcao_restos_pct || '% do valor pago'
        AS motivo_alerta
FROM ({MONTHLY_AGGREGATE}) WHERE taxa_execucao_pct < 50 AND proporcao_restos_pct > 30
"""

CRITICAL_WORK_LIST = f"""
SELECT row_number() OVER (ORDER BY proporcao_restos_pct DESC, orgao_superior, mes_ano_dt) AS posicao,
    {KEY}, taxa_execucao_pct, proporcao_restos_pct
FROM ({CROSS_ALERTS}) WHERE nivel_criticidade = 'CRITICO'
"""

MONTHLY_EVOLUTION = f"""
WITH gold AS ({MONTHLY_AGGREGATE})
SELECT gold.orgao_superior, gold.mes_ano_dt, gold.taxa_execucao_pct,
    {money("gold.taxa_execucao_pct - earlier.taxa_execucao_pct")} AS variacao_pp,
    row_number() OVER (ORDER BY gold.orgao_superior, gold.mes_ano_dt) AS posicao
FROM gold LEFT JOIN gold earlier
    ON earlier.orgao_superior = gold.orgao_superior AND earlier.mes_ano_dt = gold.mes_ano_dt - INTERVAL 1 MONTH
"""

TOP_RECENT_PAYERS = f"""
SELECT (row_number() OVER (ORDER BY sum(valor_pago) DESC NULLS FIRST, orgao_superior))::INT AS posicao,
    orgao_superior, {total("valor_pago")} AS total_pago
FROM despesas_silver WHERE orgao_superior IS NOT NULL AND mes_ano_dt >= DATE '2025-10-01'
GROUP BY orgao_superior QUALIFY posicao <= 5
"""
