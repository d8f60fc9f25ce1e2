"""DuckDB SQL reference queries that tests use to cross-check the bronze layer's results."""

from __future__ import annotations

from erario.functions.crosscheck import (
    AMOUNT_LIST,
    amount,
    ascii_lower,
    month,
    number_text,
    trimmed,
)
from erario.schemas import CURRENT_LAYOUT, LEGACY_LAYOUT

_FIELDS = CURRENT_LAYOUT.fields
_FIELD_LIST = ", ".join(_FIELDS)
_FIELD_PATTERN = r'"([^"]|"")*"|[^"\t][^\t]*|'


def _decode_latin1(hex_digits: str) -> str:
    return f"array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all({hex_digits}, '..')], '')"


_TEXT = _decode_latin1("hex(conteudo)")
_TEXT_AFTER_BOM = _decode_latin1("regexp_replace(hex(conteudo), '^EFBBBF', '')")


def _parse_lines(deliveries: str, text: str) -> str:
    return rf"""
    SELECT *, regexp_full_match(line, '({_FIELD_PATTERN})(\t({_FIELD_PATTERN}))*') AS sound,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(chr(9) || line, '\t({_FIELD_PATTERN})', 1)] AS fields
    FROM (
        SELECT file_id, arquivo, recebido_em, generate_subscripts(lines, 1) AS line_no,
            regexp_replace(unnest(lines), '\r$', '') AS line
        FROM (SELECT *, string_split(coalesce({text}, ''), chr(10)) AS lines FROM {deliveries})
    )"""


_DEDUPLICATED_FILES = """
(FROM stage_files QUALIFY row_number() OVER (PARTITION BY arquivo, conteudo ORDER BY recebido_em, file_id) = 1)
"""

VALIDATED_LINES = f"""
SELECT file_id, arquivo AS arquivo_origem, recebido_em, line_no, line,
    {", ".join(f"nullif(nullif(fields[{n}], ''), 'NULL') AS {name}" for n, name in enumerate(_FIELDS, 1))},
    CASE WHEN NOT sound THEN 'bad_quote'
         WHEN len(fields) <> 9 THEN 'field_count'
         WHEN length(fields[1]) > 20 OR length(fields[2]) > 200 OR length(fields[4]) > 200
           OR list_max([length(field) FOR field IN fields[5:9]]) > 50 THEN 'too_long' END AS reason
FROM ({_parse_lines(_DEDUPLICATED_FILES, _TEXT)})
WHERE line_no > 1 AND line <> ''
"""

LOADED_ROWS = f"SELECT file_id, arquivo_origem, {_FIELD_LIST} FROM ({VALIDATED_LINES}) WHERE reason IS NULL"

REJECTED_LINES = f"SELECT file_id, line_no, reason, line AS raw_line FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL"

MANIFEST = """
SELECT file_id, arquivo, recebido_em, octet_length(conteudo) AS size_bytes, md5(conteudo) AS md5,
    CASE WHEN row_number() OVER (PARTITION BY arquivo ORDER BY recebido_em, file_id) = 1 THEN 'new'
         WHEN row_number() OVER (PARTITION BY arquivo, conteudo ORDER BY recebido_em, file_id) > 1 THEN 'repeat'
         ELSE 'replaced' END AS status
FROM stage_files
"""

_HEADERS = f"""
SELECT file_id,
    CASE WHEN line = '' THEN []
         ELSE [{ascii_lower(trimmed("replace(name, chr(34), '')"))} FOR name IN string_split(line, chr(9))] END AS names
FROM ({_parse_lines("stage_files", _TEXT_AFTER_BOM)}) WHERE line_no = 1
"""

LOADED_LEGACY_ROWS = f"""
SELECT {", ".join(f"nullif(nullif(fields[{n}], ''), 'NULL') AS {c}" for n, c in enumerate(LEGACY_LAYOUT.fields, 1))}
FROM ({_parse_lines(_DEDUPLICATED_FILES, _TEXT)}) JOIN ({_HEADERS}) USING (file_id)
WHERE names = {list(LEGACY_LAYOUT.fields)} AND line_no > 1 AND sound AND len(fields) = 7 AND length(fields[1]) <= 20
    AND greatest(length(fields[2]), length(fields[3])) <= 200 AND list_max([length(f) FOR f IN fields[4:7]]) <= 50
"""

HEADER_DRIFT = f"""
WITH headers AS (SELECT *, {list(_FIELDS)} AS expected FROM ({_HEADERS}))
SELECT file_id, hex(conteudo) LIKE 'EFBBBF%' AS has_bom, len(names)::INT AS n_columns,
    len([name FOR name IN names IF NOT list_contains(expected, name)])::INT AS n_unexpected,
    coalesce(array_to_string([name FOR name IN expected IF NOT list_contains(names, name)], ','), '') AS missing,
    CASE WHEN len(names) = 0 THEN 'empty' WHEN names = expected THEN 'ok'
         WHEN list_sort(names) = list_sort(expected) THEN 'reordered' ELSE 'changed' END AS verdict
FROM headers JOIN stage_files USING (file_id)
"""

LINE_RECORDS = f"""
WITH lines AS ({_parse_lines("stage_files", _TEXT_AFTER_BOM)}),
headers AS (
    SELECT file_id, [{ascii_lower("name")} FOR name IN fields] AS keys FROM lines
    WHERE line_no = 1 AND line <> '' AND sound
),
records AS (
    SELECT file_id, line_no, keys, [nullif(nullif(field, ''), 'NULL') FOR field IN fields] AS texts
    FROM lines JOIN headers USING (file_id)
    WHERE line_no > 1 AND line <> '' AND sound AND len(fields) = len(keys) AND list_unique(keys) = len(keys)
)
SELECT file_id, line_no, list_count(texts)::INT AS n_values, texts[list_position(keys, 'mes_ano')] AS mes_ano,
    texts[list_position(keys, 'orgao_subordinado_cod')] AS orgao_subordinado_cod,
    texts[list_position(keys, 'valor_pago')] AS valor_pago
FROM records
"""

_JSON_OBJECTS = """
WITH records AS (
    SELECT DISTINCT *, CASE WHEN json_valid(linha) THEN linha END AS valid FROM despesas_bronze_json
),
repeating AS (
    SELECT registro_id FROM records, json_tree(valid) node
    GROUP BY registro_id, node.parent, node.key HAVING count(*) > 1
)
SELECT registro_id, dt_carga_bronze,
    CASE WHEN json_type(valid) = 'OBJECT' AND registro_id NOT IN (FROM repeating) THEN valid END AS record
FROM records
"""
_JSON_NUMBERS = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _json_text(key: str) -> str:
    return f"CASE WHEN json_type(record, {key}) = 'VARCHAR' THEN {trimmed(f'json_extract_string(record, {key})')} END"


def _json_amount(key: str) -> str:
    as_decimal = f"try_cast(json_extract_string(record, {key}) AS DECIMAL(20,2))"
    is_number = f"json_type(record, {key}) IN {_JSON_NUMBERS}"
    return f"CASE WHEN {is_number} THEN {as_decimal} ELSE {amount(_json_text(key))} END"


def _key_with_fallback(key: str, legacy_key: str) -> str:
    return (
        f"CASE WHEN json_exists(record, '{key}') THEN '{key}' ELSE '{legacy_key}' END"
    )


TYPED_RECORDS = f"""
SELECT registro_id, record IS NOT NULL AS readable,
    CASE WHEN json_type(record, 'orgao_subordinado_cod') IN ('BIGINT', 'UBIGINT')
         THEN json_extract_string(record, 'orgao_subordinado_cod')
         ELSE {_json_text("'orgao_subordinado_cod'")} END AS orgao_subordinado_cod,
    {month(_json_text("'mes_ano'"))} AS mes_ano_dt,
    {_json_text(_key_with_fallback("orgao_superior_descricao", "orgao_superior"))} AS orgao_superior,
    {_json_text(_key_with_fallback("orgao_subordinado_descricao", "orgao_vinculado"))} AS orgao_subordinado,
    {_json_amount("'valor_empenhado'")} AS valor_empenhado,
    {_json_amount("'valor_liquidado'")} AS valor_liquidado,
    {_json_amount("'valor_pago'")} AS valor_pago,
    {_json_amount(_key_with_fallback("restos_a_pagar_inscritos", "valor_restos_pagar"))} AS restos_a_pagar_inscritos,
    {_json_amount("'restos_a_pagar_pagos'")} AS restos_a_pagar_pagos
FROM ({_JSON_OBJECTS})
"""

KEY_PROFILE = f"""
SELECT entry.key AS json_key,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string' WHEN entry.type IN {_JSON_NUMBERS} THEN 'number'
         ELSE lower(entry.type) END AS json_type,
    count(*) AS n_records, min(dt_carga_bronze) AS first_seen, max(dt_carga_bronze) AS last_seen
FROM ({_JSON_OBJECTS}) objects, json_each(record) entry
GROUP BY ALL
"""

COLUMN_PROFILE = f"""
SELECT dt_carga_bronze::DATE AS load_day, column_name, count(*) AS n_rows,
    count(*) FILTER (cell IS NULL) AS n_null,
    count(*) FILTER ({trimmed("cell")} = '') AS n_blank,
    count(*) FILTER ({trimmed("cell")} <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS n_padded,
    count(DISTINCT cell) AS n_distinct, max(length(cell))::INT AS max_length
FROM despesas_bronze UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({_FIELD_LIST}))
GROUP BY ALL
"""

MONTH_FORMATS = f"""
SELECT mes_ano, count(*) AS n_rows, {month("mes_ano")} AS mes_ano_dt,
    CASE WHEN regexp_full_match(mes_ano, ' *[0-9][0-9]/[0-9][0-9] *') THEN {month("mes_ano")} END AS strict_dt
FROM despesas_bronze GROUP BY mes_ano
"""

AMOUNT_ISSUES = rf"""
SELECT linha_id, column_name, raw_text, parsed,
    CASE WHEN parsed IS NULL THEN 'unreadable'
         WHEN regexp_full_match({trimmed("replace(raw_text, chr(34), '')")}, '[^,]*\.[0-9][0-9]?') THEN 'dot_decimal'
         WHEN try_cast({number_text("raw_text")} AS DECIMAL(38,20)) <> parsed THEN 'rounded' END AS issue
FROM (
    SELECT *, {amount("raw_text")} AS parsed FROM despesas_bronze UNPIVOT (raw_text FOR column_name IN ({AMOUNT_LIST}))
)
WHERE issue IS NOT NULL
"""
