"""Column names, file layouts and schemas for the spending tables.

A government *body* (code and name) belongs to a *ministry*. Each month it reports five amounts: committed
(empenhado), verified (liquidado), paid (pago), and the carry-over (restos a pagar) that it
registered and paid. Columns keep the publisher's Portuguese names.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(20, 2)
TOTAL_TYPE = DecimalType(30, 2)

CODE = "orgao_subordinado_cod"
MONTH = "mes_ano_dt"
MINISTRY = "orgao_superior"
BODY = "orgao_subordinado"
SOURCE_FILE = "arquivo_origem"
BUSINESS_KEY = (CODE, MONTH)

COMMITTED = "valor_empenhado"
VERIFIED = "valor_liquidado"
PAID = "valor_pago"
CARRIED = "restos_a_pagar_inscritos"
CARRIED_PAID = "restos_a_pagar_pagos"
AMOUNT_COLUMNS = (COMMITTED, VERIFIED, PAID, CARRIED, CARRIED_PAID)

ROW_ID = "linha_id"
MONTH_TEXT = "mes_ano"
MINISTRY_TEXT = "orgao_superior_descricao"
BODY_TEXT = "orgao_subordinado_descricao"
RECORD_ID = "registro_id"

RAW_LOADED_AT = "dt_carga_bronze"
SILVER_LOADED_AT = "dt_carga_silver"
SILVER_UPDATED_AT = "dt_atualizacao_silver"
GOLD_LOADED_AT = "dt_carga_gold"
GOLD_UPDATED_AT = "dt_atualizacao_gold"

LEGACY_MONTH = "data_referencia"
LEGACY_BODY = "orgao_vinculado"
LEGACY_CARRIED = "valor_restos_pagar"
LEGACY_AMOUNT_COLUMNS = (COMMITTED, VERIFIED, PAID, LEGACY_CARRIED)
LEGACY_TOTAL_COLUMNS = (
    "total_empenhado",
    "total_liquidado",
    "total_pago",
    "total_restos_pagar",
)
LEGACY_LOADED_AT = "data_carga"
LEGACY_UPDATED_AT = "data_atualizacao"

# Maps each amount column to its total column in the monthly aggregate.
AMOUNT_TO_TOTAL_COLUMN = {
    COMMITTED: "total_empenhado",
    VERIFIED: "total_liquidado",
    PAID: "total_pago",
    CARRIED: "total_restos_inscritos",
    CARRIED_PAID: "total_restos_pagos",
}
GOLD_KEY = (MONTH, MINISTRY)
EXECUTION_RATE = "taxa_execucao_pct"
CARRY_OVER_RATIO = "proporcao_restos_pct"
BODY_COUNT = "qtd_orgaos_subordinados"
GOLD_METRICS = (
    *AMOUNT_TO_TOTAL_COLUMN.values(),
    EXECUTION_RATE,
    CARRY_OVER_RATIO,
    BODY_COUNT,
)


def struct_of(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns, preserving the mapping's order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class FileLayout:
    """The ordered string fields of a source file, each with its maximum length (None for no limit)."""

    max_lengths: Mapping[str, int | None]

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(self.max_lengths)

    @property
    def types(self) -> dict[str, DataType]:
        return dict.fromkeys(self.fields, StringType())


CURRENT_LAYOUT = FileLayout(
    {
        MONTH_TEXT: 20,
        MINISTRY_TEXT: 200,
        CODE: None,
        BODY_TEXT: 200,
        **dict.fromkeys(AMOUNT_COLUMNS, 50),
    }
)
LEGACY_LAYOUT = FileLayout(
    {
        MONTH_TEXT: 20,
        MINISTRY: 200,
        LEGACY_BODY: 200,
        **dict.fromkeys(LEGACY_AMOUNT_COLUMNS, 50),
    }
)

# Maps each renamed column to its name in the legacy layout.
CURRENT_TO_LEGACY_COLUMN = {
    MINISTRY_TEXT: MINISTRY,
    BODY_TEXT: LEGACY_BODY,
    CARRIED: LEGACY_CARRIED,
}

DELIVERIES = struct_of(
    {
        "file_id": LongType(),
        "arquivo": StringType(),
        "recebido_em": TimestampNTZType(),
        "conteudo": BinaryType(),
    }
)
BRONZE = struct_of(
    {
        ROW_ID: LongType(),
        **CURRENT_LAYOUT.types,
        SOURCE_FILE: StringType(),
        RAW_LOADED_AT: TimestampNTZType(),
    }
)
BRONZE_JSON = struct_of(
    {RECORD_ID: LongType(), "linha": StringType(), RAW_LOADED_AT: TimestampNTZType()}
)
BRONZE_LEGACY = struct_of(LEGACY_LAYOUT.types)

# Business column types of a parsed record (one government body and month).
BUSINESS_COLUMN_TYPES = {
    CODE: StringType(),
    MONTH: DateType(),
    MINISTRY: StringType(),
    BODY: StringType(),
    **dict.fromkeys(AMOUNT_COLUMNS, AMOUNT_TYPE),
}
BUSINESS_COLUMNS = tuple(BUSINESS_COLUMN_TYPES)

SILVER = struct_of(
    {
        **BUSINESS_COLUMN_TYPES,
        SILVER_LOADED_AT: TimestampNTZType(),
        SILVER_UPDATED_AT: TimestampNTZType(),
        SOURCE_FILE: StringType(),
    }
)
GOLD = struct_of(
    {
        MONTH: DateType(),
        MINISTRY: StringType(),
        **dict.fromkeys(AMOUNT_TO_TOTAL_COLUMN.values(), TOTAL_TYPE),
        EXECUTION_RATE: TOTAL_TYPE,
        CARRY_OVER_RATIO: TOTAL_TYPE,
        BODY_COUNT: LongType(),
        GOLD_LOADED_AT: TimestampNTZType(),
        GOLD_UPDATED_AT: TimestampNTZType(),
    }
)
