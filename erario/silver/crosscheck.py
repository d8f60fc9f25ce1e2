"""DuckDB reference queries that the tests use to verify silver layer results."""

from __future__ import annotations

from erario.functions.crosscheck import (
    AMOUNT_LIST,
    amount,
    figures,
    money,
    month,
    total,
    total_or_zero,
    trimmed,
)
from erario.schemas import AMOUNT_COLUMNS, LEGACY_AMOUNT_COLUMNS

KEY = "orgao_subordinado_cod, mes_ano_dt"
BUSINESS_COLUMN_LIST = f"{KEY}, orgao_superior, orgao_subordinado, {AMOUNT_LIST}"

_RUN_TIME = "TIMESTAMP '2026-04-16 02:00:00'"
_AMOUNTS_DIFFER = f"{figures('stored')} <> {figures('offered')}"


def typed_rows_sql(raw_table: str = "despesas_bronze") -> str:
    """Build a subquery that parses every raw row and flags those with a valid business key as ``usable``."""
    return f"""(
    SELECT *, orgao_subordinado_cod IS NOT NULL AND mes_ano_dt IS NOT NULL AS usable FROM (
        SELECT linha_id, {trimmed("orgao_subordinado_cod")} AS orgao_subordinado_cod, {month("mes_ano")} AS mes_ano_dt,
            {trimmed("orgao_superior_descricao")} AS orgao_superior,
            {trimmed("orgao_subordinado_descricao")} AS orgao_subordinado,
            {", ".join(f"{amount(name)} AS {name}" for name in AMOUNT_COLUMNS)}, arquivo_origem, dt_carga_bronze
        FROM {raw_table}
    ))"""


def winners(raw_table: str = "despesas_bronze") -> str:
    return f"(FROM {typed_rows_sql(raw_table)} WHERE usable QUALIFY linha_id = max(linha_id) OVER (PARTITION BY {KEY}))"


def _qualified_columns(table: str) -> str:
    return ", ".join(f"{table}.{name}" for name in BUSINESS_COLUMN_LIST.split(", "))


def merged(raw_table: str = "despesas_bronze") -> str:
    return f"""
    WITH offered AS {winners(raw_table)}, stored AS (FROM despesas_silver)
    SELECT stored.* FROM stored LEFT JOIN offered USING ({KEY}) WHERE offered.linha_id IS NULL OR NOT {_AMOUNTS_DIFFER}
    UNION ALL
    SELECT {_qualified_columns("offered")}, stored.dt_carga_silver, {_RUN_TIME}, offered.arquivo_origem
    FROM stored JOIN offered USING ({KEY}) WHERE {_AMOUNTS_DIFFER}
    UNION ALL
    SELECT {BUSINESS_COLUMN_LIST}, {_RUN_TIME}, {_RUN_TIME}, arquivo_origem FROM offered ANTI JOIN stored USING ({KEY})
    """


CLEAN_ROWS = f"SELECT linha_id, {BUSINESS_COLUMN_LIST}, arquivo_origem FROM {typed_rows_sql()} WHERE usable"

REJECTED_ROWS = f"""
SELECT linha_id,
    CASE WHEN mes_ano IS NULL THEN 'missing_month' WHEN orgao_subordinado_cod IS NULL THEN 'missing_code'
         ELSE 'bad_month' END AS reason,
    mes_ano, orgao_subordinado_cod, arquivo_origem
FROM despesas_bronze WHERE linha_id NOT IN (SELECT linha_id FROM ({CLEAN_ROWS}))
"""

MERGED_TABLE = merged()

MERGE_ACTIONS_SQL = f"""
WITH offered AS {winners()},
stored AS (SELECT 1 AS run_no, * FROM despesas_silver UNION ALL SELECT 2, * FROM ({MERGED_TABLE})),
decided AS (
    SELECT run_no, mes_ano_dt,
        CASE WHEN stored.run_no IS NULL THEN 'inserted' WHEN offered.run_no IS NULL THEN 'unmatched'
             WHEN {_AMOUNTS_DIFFER} THEN 'updated' ELSE 'unchanged' END AS action
    FROM stored FULL JOIN (SELECT unnest([1, 2]) AS run_no, * FROM offered) offered USING (run_no, {KEY})
)
SELECT run_no, mes_ano_dt, count(*) FILTER (action = 'inserted') AS inserted,
    count(*) FILTER (action = 'updated') AS updated,
    count(*) FILTER (action = 'unchanged') AS unchanged, count(*) FILTER (action = 'unmatched') AS unmatched
FROM decided GROUP BY ALL
"""


def _build_merge_status_sql(source_name: str, source_sql: str) -> str:
    return f"""(
    WITH offered AS ({source_sql}), stored AS (SELECT row_number() OVER () AS row_no, * FROM despesas_silver),
    rivals AS (SELECT count(*) AS n FROM stored JOIN offered USING ({KEY}) WHERE {_AMOUNTS_DIFFER} GROUP BY row_no),
    counts AS (
        SELECT count(*) FILTER (n > 1) AS ambiguous_rows, count(*) AS updates,
            (SELECT count(*) FROM offered ANTI JOIN stored USING ({KEY})) AS inserts,
            (SELECT count(*) FROM stored) AS size
        FROM rivals
    )
    SELECT '{source_name}' AS source, if(ambiguous_rows > 0, 'ERROR', 'SUCCESS') AS status, ambiguous_rows,
        if(ambiguous_rows > 0, 0, inserts) AS rows_inserted, if(ambiguous_rows > 0, 0, updates) AS rows_updated,
        size + rows_inserted AS table_rows,
        nullif(ambiguous_rows, 0) || ' stored rows would be updated by two or more source rows' AS message
    FROM counts)"""


MERGE_STATUSES_SQL = f"{_build_merge_status_sql('all_rows', CLEAN_ROWS)} UNION ALL {_build_merge_status_sql('latest_only', winners())}"

DUPLICATE_KEYS_SQL = f"""
WITH repeated AS (
    SELECT {KEY}, count(*) AS n_rows, count(DISTINCT arquivo_origem) AS n_files,
        count(DISTINCT {figures("clean")}) AS n_versions, max(linha_id) AS winning_linha_id
    FROM ({CLEAN_ROWS}) clean GROUP BY ALL HAVING count(*) > 1
)
SELECT repeated.*, coalesce(n, 0) AS stored_rows
FROM repeated LEFT JOIN (SELECT {KEY}, count(*) AS n FROM despesas_silver GROUP BY ALL) USING ({KEY})
"""

MISSED_UPDATES_SQL = f"""
SELECT {KEY}, linha_id, stored.orgao_superior AS stored_superior, offered.orgao_superior AS new_superior,
    stored.orgao_subordinado AS stored_name, offered.orgao_subordinado AS new_name,
    {" OR ".join(f"(stored.{name} IS NULL) <> (offered.{name} IS NULL)" for name in AMOUNT_COLUMNS)} AS null_zero_differs
FROM despesas_silver stored JOIN {winners()} offered USING ({KEY})
WHERE NOT {_AMOUNTS_DIFFER}
    AND (null_zero_differs OR stored_superior IS DISTINCT FROM new_superior OR stored_name IS DISTINCT FROM new_name)
"""

CHANGE_FEED_SQL = f"""
WITH offered AS {winners()}, stored AS (FROM despesas_silver)
SELECT 'insert' AS change, {BUSINESS_COLUMN_LIST}, arquivo_origem FROM offered ANTI JOIN stored USING ({KEY})
UNION ALL
SELECT 'update_before', {_qualified_columns("stored")}, stored.arquivo_origem FROM stored JOIN offered USING ({KEY})
WHERE {_AMOUNTS_DIFFER}
UNION ALL
SELECT 'update_after', {_qualified_columns("offered")}, offered.arquivo_origem FROM stored JOIN offered USING ({KEY})
WHERE {_AMOUNTS_DIFFER}
"""

HISTORY_SQL = f"""
WITH loads AS (
    FROM {typed_rows_sql()} WHERE usable QUALIFY linha_id = max(linha_id) OVER (PARTITION BY {KEY}, dt_carga_bronze)
),
openers AS (
    FROM loads
    QUALIFY {figures("loads")}
        IS DISTINCT FROM lag({figures("loads")}) OVER (PARTITION BY {KEY} ORDER BY dt_carga_bronze)
)
SELECT {KEY}, (row_number() OVER by_load)::INT AS version, orgao_superior, orgao_subordinado, {AMOUNT_LIST},
    dt_carga_bronze AS valid_from, lead(dt_carga_bronze) OVER by_load AS valid_to
FROM openers WINDOW by_load AS (PARTITION BY {KEY} ORDER BY dt_carga_bronze)
"""

RESTATEMENT_IMPACT_SQL = f"""
WITH firsts AS (
    SELECT {KEY}, arg_min(coalesce(valor_pago, 0), linha_id) AS first_paid FROM ({CLEAN_ROWS}) GROUP BY ALL
)
SELECT mes_ano_dt, orgao_superior, count(*) AS n_keys,
    count(*) FILTER (first_paid <> coalesce(valor_pago, 0)) AS n_restated,
    {total("first_paid")} AS pago_primeiro, {total_or_zero("valor_pago")} AS pago_ultimo,
    {total("abs(coalesce(valor_pago, 0) - first_paid)")} AS revisao_absoluta
FROM {winners()} JOIN firsts USING ({KEY}) GROUP BY ALL
"""

_ROW_OUTCOMES = ("dropped", "superseded", "winning")
FILE_RECONCILIATION_SQL = f"""
SELECT arquivo_origem, count(*) AS n_rows,
    {", ".join(f"count(*) FILTER (fate = '{outcome}') AS n_{outcome}" for outcome in _ROW_OUTCOMES)},
    {", ".join(total_or_zero(f"CASE fate WHEN '{outcome}' THEN valor_pago END") + f" AS pago_{outcome}" for outcome in _ROW_OUTCOMES)}
FROM (
    SELECT *, CASE WHEN NOT usable THEN 'dropped' WHEN linha_id = max(linha_id) OVER (PARTITION BY {KEY}) THEN 'winning'
                   ELSE 'superseded' END AS fate
    FROM {typed_rows_sql()}
)
GROUP BY ALL
"""


def build_typed_legacy_sql(raw_table: str = "despesas_bronze_legacy") -> str:
    amounts_sql = ", ".join(
        f"{amount(name)} AS {name}" for name in LEGACY_AMOUNT_COLUMNS
    )
    return f"""
    SELECT {month("mes_ano")} AS data_referencia, {trimmed("orgao_superior")} AS orgao_superior,
        {trimmed("orgao_vinculado")} AS orgao_vinculado, {amounts_sql}
    FROM {raw_table} WHERE data_referencia IS NOT NULL"""


CLEAN_LEGACY_ROWS_SQL = build_typed_legacy_sql()

LEGACY_TOTALS_SQL = f"""{total("valor_empenhado")} AS total_empenhado, {total("valor_liquidado")} AS total_liquidado,
    {total("valor_pago")} AS total_pago, {total("valor_restos_pagar")} AS total_restos_pagar"""

LEGACY_MONTHLY_TOTALS_SQL = f"""
SELECT data_referencia, orgao_superior, {LEGACY_TOTALS_SQL}
FROM ({CLEAN_LEGACY_ROWS_SQL}) WHERE orgao_superior IS NOT NULL GROUP BY ALL
"""

_LEGACY_NAMES_SQL = f"""
SELECT {trimmed("orgao_superior")} AS orgao_superior, {trimmed("orgao_vinculado")} AS orgao_vinculado,
    count(*) AS n_rows
FROM despesas_bronze_legacy WHERE orgao_superior IS NOT NULL AND orgao_vinculado IS NOT NULL GROUP BY 1, 2
"""

BACKFILLED_CODES_SQL = f"""
SELECT names.orgao_superior, orgao_vinculado, n_rows, count(DISTINCT known.orgao_subordinado_cod) AS n_codes,
    first(known.orgao_subordinado_cod ORDER BY mes_ano_dt NULLS LAST, known.orgao_subordinado_cod)
        AS orgao_subordinado_cod
FROM ({_LEGACY_NAMES_SQL}) names
LEFT JOIN (FROM despesas_silver WHERE orgao_subordinado_cod <> '') known
    ON known.orgao_superior = names.orgao_superior AND known.orgao_subordinado = names.orgao_vinculado
GROUP BY 1, 2, 3
"""

MATCHED_NAMES_SQL = f"""
WITH known AS (SELECT DISTINCT orgao_superior, orgao_subordinado AS name FROM despesas_silver),
unknown AS (
    SELECT orgao_superior, orgao_vinculado FROM ({_LEGACY_NAMES_SQL}) EXCEPT SELECT orgao_superior, name FROM known
),
-- DuckDB counts edits in bytes, so each character that occurs is first replaced by a single byte of its own.
letters AS (
    SELECT letter, chr((row_number() OVER ())::INT) AS stand_in
    FROM (
        SELECT DISTINCT unnest(regexp_extract_all(lower(name), '(?s).')) AS letter
        FROM (SELECT name FROM known UNION SELECT orgao_vinculado FROM unknown)
    )
),
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY letter) AS wide, string_agg(stand_in, '' ORDER BY letter) AS narrow
    FROM letters
),
near AS (
    SELECT orgao_superior, orgao_vinculado, name AS matched_name,
        levenshtein(translate(lower(orgao_vinculado), (SELECT wide FROM alphabet), (SELECT narrow FROM alphabet)),
                    translate(lower(name), (SELECT wide FROM alphabet), (SELECT narrow FROM alphabet)))::INT AS distance
    FROM unknown JOIN known USING (orgao_superior)
)
SELECT orgao_superior, orgao_vinculado, matched_name, distance
FROM unknown LEFT JOIN (FROM near WHERE distance <= 3) USING (orgao_superior, orgao_vinculado)
QUALIFY row_number() OVER (PARTITION BY orgao_superior, orgao_vinculado ORDER BY distance, matched_name) = 1
"""

YEARLY_HISTORY_SQL = f"""
WITH both_layouts AS (
    SELECT data_referencia AS day, orgao_superior, valor_empenhado, valor_liquidado, valor_pago,
        valor_restos_pagar AS restos
    FROM ({CLEAN_LEGACY_ROWS_SQL}) WHERE data_referencia < DATE '2022-01-01'
    UNION ALL
    SELECT mes_ano_dt, orgao_superior, valor_empenhado, valor_liquidado, valor_pago, restos_a_pagar_inscritos
    FROM despesas_silver WHERE mes_ano_dt >= DATE '2022-01-01'
),
years AS (
    SELECT year(day)::INT AS ano, orgao_superior, count(DISTINCT month(day)) AS meses_com_dados,
        {total("valor_empenhado")} AS total_empenhado, {total("valor_liquidado")} AS total_liquidado,
        {total("valor_pago")} AS total_pago, {total("restos")} AS total_restos
    FROM both_layouts WHERE orgao_superior IS NOT NULL GROUP BY ALL
)
SELECT years.*, {money("years.total_pago - earlier.total_pago")} AS variacao_pago
FROM years LEFT JOIN years earlier ON earlier.orgao_superior = years.orgao_superior AND earlier.ano = years.ano - 1
"""
