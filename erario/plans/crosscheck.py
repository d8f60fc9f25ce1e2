"""DuckDB reference queries for the nightly pipeline's tables and logs, used as expected results in tests."""

from __future__ import annotations

from erario.bronze.crosscheck import VALIDATED_LINES, LOADED_LEGACY_ROWS, MANIFEST
from erario.functions.crosscheck import AMOUNT_LIST, figures, total
from erario.gold.crosscheck import MONTHLY_AGGREGATE, aggregate, upserted
from erario.schemas import CURRENT_LAYOUT, GOLD_METRICS
from erario.silver.crosscheck import (
    KEY,
    LEGACY_TOTALS_SQL,
    BUSINESS_COLUMN_LIST,
    merged,
    build_typed_legacy_sql,
    winners,
)

DELIVERED_ROWS = f"""(
SELECT row_number() OVER (ORDER BY recebido_em, file_id, line_no) AS linha_id, {", ".join(CURRENT_LAYOUT.fields)},
    arquivo_origem, recebido_em AS dt_carga_bronze
FROM ({VALIDATED_LINES}) WHERE reason IS NULL
)"""

_TABLES_AFTER_NIGHTLY_RUN = f"""
WITH delivered AS {DELIVERED_ROWS},
raw AS (
    FROM despesas_bronze UNION ALL
    SELECT * REPLACE (linha_id + (SELECT coalesce(max(linha_id), 0)::HUGEINT FROM despesas_bronze) AS linha_id)
    FROM delivered
),
silver AS ({merged("raw")}),
gold AS ({upserted(MONTHLY_AGGREGATE, aggregate("silver"))})
"""

AGGREGATE_AFTER_NIGHTLY_RUN = f"{_TABLES_AFTER_NIGHTLY_RUN} FROM gold"

_UPDATED_COLUMNS = ", ".join(
    f"offered.{name}"
    for name in f"orgao_superior, orgao_subordinado, {AMOUNT_LIST}".split(", ")
)
_ANY_DIFFERENCE = " OR ".join(
    f"stored.{name} IS DISTINCT FROM fresh.{name}" for name in GOLD_METRICS
)
AGGREGATE_AFTER_EXACT_RUN = f"""
{_TABLES_AFTER_NIGHTLY_RUN}, offered AS {winners("raw")},
exact AS (
    SELECT {BUSINESS_COLUMN_LIST} FROM despesas_silver ANTI JOIN offered USING ({KEY})
    UNION ALL SELECT {KEY}, {_UPDATED_COLUMNS} FROM offered LEFT JOIN despesas_silver USING ({KEY})
)
SELECT mes_ano_dt, orgao_superior, {", ".join(f"fresh.{name}" for name in GOLD_METRICS)},
    CASE WHEN stored.mes_ano_dt IS NULL THEN 'inserted' WHEN fresh.mes_ano_dt IS NULL THEN 'deleted'
         WHEN {_ANY_DIFFERENCE} THEN 'updated' ELSE 'kept' END AS action
FROM ({MONTHLY_AGGREGATE}) stored FULL JOIN ({aggregate("exact")}) fresh USING (mes_ano_dt, orgao_superior)
"""

LEGACY_AGGREGATE = f"""
SELECT data_referencia, orgao_superior, {LEGACY_TOTALS_SQL}, count(*) AS n_rows, count(*) FILTER (delivered) AS n_from_files
FROM (
    SELECT *, false AS delivered FROM ({build_typed_legacy_sql()})
    UNION ALL SELECT *, true FROM ({build_typed_legacy_sql(f"({LOADED_LEGACY_ROWS})")})
)
WHERE orgao_superior IS NOT NULL GROUP BY ALL
"""

_REMAINING_BRONZE_ROWS = (
    "(FROM despesas_bronze WHERE dt_carga_bronze::DATE <> '2026-02-16')"
)
ROLLED_BACK_KEYS = f"""
SELECT {KEY}, lost.linha_id AS withdrawn_linha_id, runner_up.linha_id AS new_linha_id,
    CASE WHEN runner_up.linha_id IS NOT NULL THEN 'replaced' WHEN stored THEN 'restored' ELSE 'deleted' END AS action,
    pago_antes, pago_depois
FROM {winners()} lost
LEFT JOIN {winners(_REMAINING_BRONZE_ROWS)} runner_up USING ({KEY})
LEFT JOIN (SELECT DISTINCT {KEY}, true AS stored FROM despesas_silver) USING ({KEY})
LEFT JOIN (SELECT {KEY}, {total("valor_pago")} AS pago_antes FROM ({merged()}) GROUP BY ALL) USING ({KEY})
LEFT JOIN (SELECT {KEY}, {total("valor_pago")} AS pago_depois FROM ({merged(_REMAINING_BRONZE_ROWS)}) GROUP BY ALL) USING ({KEY})
WHERE lost.dt_carga_bronze::DATE = '2026-02-16'
"""

RESTART_LOG = f"""
{_TABLES_AFTER_NIGHTLY_RUN}, offered AS {winners("raw")},
steps (step, does_its_work_in, inserted, updated, size) AS (
    SELECT 'load', 1, (SELECT count(*) FROM delivered), 0, (SELECT count(*) FROM raw)
    UNION ALL
    SELECT 'clean', 2, (SELECT count(*) FROM offered ANTI JOIN despesas_silver USING ({KEY})),
        (SELECT count(*) FROM despesas_silver stored JOIN offered USING ({KEY})
            WHERE {figures("stored")} <> {figures("offered")}),
        (SELECT count(*) FROM silver)
    UNION ALL
    SELECT 'aggregate', 2, count(*) FILTER (action = 'inserted'), count(*) FILTER (action = 'updated'), count(*)
    FROM gold
)
SELECT attempt::INT AS attempt, step, 'SUCCESS' AS status,
    CASE WHEN attempt = does_its_work_in THEN inserted ELSE 0 END AS rows_inserted,
    CASE WHEN attempt = does_its_work_in THEN updated ELSE 0 END AS rows_updated, size AS table_rows
FROM (SELECT *, unnest(generate_series(does_its_work_in, 3)) AS attempt FROM steps)
UNION ALL
SELECT 1, 'clean', 'ERROR', 0, 0, count(*) FROM despesas_silver
"""


def _load_run_sql(run_no: int, seen_filter: str, new_filter: str) -> str:
    return f"""
    SELECT {run_no} AS run_no, (SELECT count(*) FROM files WHERE {seen_filter}) AS files_seen,
        (SELECT count(*) FROM files WHERE status <> 'repeat' AND {new_filter}) AS files_taken,
        count(*) FILTER (reason IS NULL AND {new_filter}) AS rows_loaded,
        count(*) FILTER (reason IS NOT NULL AND {new_filter}) AS rows_rejected,
        count(*) FILTER (reason IS NULL AND {seen_filter}) AS table_rows
    FROM lines"""


_BEFORE_CUTOFF = "recebido_em < '2026-05-01'"
INCREMENTAL_LOADS = f"""
WITH files AS ({MANIFEST}), lines AS ({VALIDATED_LINES})
{_load_run_sql(1, _BEFORE_CUTOFF, _BEFORE_CUTOFF)} UNION ALL {_load_run_sql(2, _BEFORE_CUTOFF, "false")}
UNION ALL {_load_run_sql(3, "true", f"NOT {_BEFORE_CUTOFF}")} UNION ALL {_load_run_sql(4, "true", "false")}
"""
