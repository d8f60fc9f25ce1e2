"""Publish the silver table, gold table and monthly views to the catalog, for tools that do not use this library."""

from __future__ import annotations

from functools import partial

from erario.gold.monthly import (
    ALERT_CAUSE,
    CARRY_OVER_FLAG,
    CRITICALITY,
    EFFICIENCY_CLASS,
    HIGH_CARRY_OVER,
    LOW_EXECUTION,
    NO_DATA,
)
from erario.schemas import (
    MINISTRY,
    MONTH,
    PAID,
    CARRY_OVER_RATIO,
    EXECUTION_RATE,
    AMOUNT_TO_TOTAL_COLUMN,
    TOTAL_TYPE,
)
from erario.session import run_concurrently
from erario.sources.catalog import get_qualified_name, publish_copy, publish_view
from erario.warehouse import Warehouse

# The control total column of each published table or view, used to compare its versions.
CONTROL_COLUMNS = {
    "silver": PAID,
    "gold": "total_pago",
    "gold_monthly_ranking": "total_pago",
    "gold_restos_flag": "total_restos_inscritos",
    "gold_efficiency_class": "total_liquidado",
    "gold_cross_alert": CARRY_OVER_RATIO,
}

# Catalog views are stored as SQL, so these reimplement ``erario.gold.monthly`` with the same thresholds.
_VIEWS = {
    "gold_monthly_ranking": f"""
        SELECT {MONTH}, {MINISTRY}, total_pago, total_empenhado, {EXECUTION_RATE},
            CAST(rank() OVER (PARTITION BY {MONTH} ORDER BY total_pago DESC NULLS LAST) AS BIGINT) AS posicao_ranking
        FROM monthly""",
    "gold_restos_flag": f"""
        SELECT {MONTH}, {MINISTRY}, total_restos_inscritos, total_restos_pagos, {CARRY_OVER_RATIO},
            if(total_pago > 0 AND total_restos_inscritos IS NOT NULL, {CARRY_OVER_FLAG.sql(CARRY_OVER_RATIO)}, '{NO_DATA}')
                AS flag_alerta_restos
        FROM monthly""",
    "gold_efficiency_class": f"""
        SELECT {MONTH}, {MINISTRY}, total_empenhado, total_liquidado, total_pago, {EXECUTION_RATE},
            if(total_empenhado > 0 AND total_pago IS NOT NULL, {EFFICIENCY_CLASS.sql(EXECUTION_RATE)}, '{NO_DATA}')
                AS classificacao_eficiencia
        FROM monthly""",
    "gold_cross_alert": f"""
        SELECT {MONTH}, {MINISTRY}, {EXECUTION_RATE}, {CARRY_OVER_RATIO}, {CRITICALITY.sql(CARRY_OVER_RATIO)} AS nivel_criticidade,
            format_string('{ALERT_CAUSE}', string({EXECUTION_RATE}), string({CARRY_OVER_RATIO})) AS motivo_alerta
        FROM monthly WHERE {EXECUTION_RATE} < {LOW_EXECUTION} AND {CARRY_OVER_RATIO} > {HIGH_CARRY_OVER}""",
}


def publish_layers(warehouse: Warehouse) -> None:
    """Publish the current snapshots as ``<database>.silver`` and ``.gold``, and create the four views on silver once.

    Each catalog table points to a plain Parquet directory containing only the current rows. This requires a copy,
    which is made only if the table has changed since it was last published.
    """
    tables = {"silver": warehouse.silver, "gold": warehouse.gold}
    run_concurrently(
        warehouse.spark,
        [
            partial(publish_copy, warehouse, name, table)
            for name, table in tables.items()
        ],
    )
    for name, query in _VIEWS.items():
        publish_view(
            warehouse,
            name,
            f"WITH monthly AS ({_monthly_totals_sql(get_qualified_name(warehouse, 'silver'))}) {query}",
        )


def _monthly_totals_sql(silver_table: str) -> str:
    decimal_type = TOTAL_TYPE.simpleString()

    def percentage_sql(numerator: str, denominator: str) -> str:
        return f"CAST(if({denominator} > 0, try_divide({numerator}, {denominator}) * 100, 0) AS {decimal_type})"

    totals_sql = ", ".join(
        f"CAST(sum({amount}) AS {decimal_type}) AS {name}"
        for amount, name in AMOUNT_TO_TOTAL_COLUMN.items()
    )
    return f"""
        SELECT *, {percentage_sql("total_pago", "total_empenhado")} AS {EXECUTION_RATE},
            {percentage_sql("total_restos_inscritos", "total_pago")} AS {CARRY_OVER_RATIO}
        FROM (
            SELECT {MONTH}, {MINISTRY}, {totals_sql} FROM {silver_table}
            WHERE {MONTH} IS NOT NULL AND {MINISTRY} IS NOT NULL GROUP BY {MONTH}, {MINISTRY}
        )"""
