"""Per-body analyses: spending rankings, budget over-execution and entity resolution of body codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.columns import all_not_null
from erario.functions.measures import (
    as_total,
    percentage,
    percentage_of_positive,
    total,
    total_or_zero,
)
from erario.operators.components import connected_components
from erario.operators.lookup import join_lookup
from erario.operators.ranking import with_running_totals
from erario.schemas import (
    BODY,
    BUSINESS_KEY,
    CARRIED,
    CARRIED_PAID,
    CODE,
    COMMITTED,
    MINISTRY,
    MONTH,
    PAID,
)
from erario.session import materialize


def over_execution(silver: DataFrame) -> DataFrame:
    """Return the body-years in which payments exceeded commitments, along with their cancelled commitments."""
    cancelled = F.when(F.col(COMMITTED) < 0, F.col(COMMITTED))
    committed = total_or_zero(COMMITTED)
    paid = total_or_zero(PAID)
    return (
        silver.filter(all_not_null(*BUSINESS_KEY))
        .groupBy(CODE, F.year(MONTH).alias("ano"))
        .agg(
            committed.alias("total_empenhado"),
            paid.alias("total_pago"),
            as_total(paid - committed).alias("excesso"),
            percentage_of_positive(paid, committed).alias("taxa_execucao"),
            F.count(cancelled).alias("qtd_empenhos_negativos"),
            total_or_zero(cancelled).alias("total_anulado"),
        )
        .filter(F.col("excesso") > 0)
    )


def top_bodies_by_carry_over(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` bodies per ministry by registered carry-over, with their share of the ministry total.

    Spark applies the per-ministry limit in each task before the shuffle, avoiding a full sort of large ministries.
    """
    carry_over_rows = silver.filter((F.col(CARRIED) > 0) & all_not_null(MINISTRY, CODE))
    body_totals = carry_over_rows.groupBy(MINISTRY, CODE).agg(
        total(CARRIED).alias("total_restos_inscritos"),
        total_or_zero(CARRIED_PAID).alias("total_restos_pagos"),
        as_total(total(CARRIED) - total_or_zero(CARRIED_PAID)).alias("saldo"),
    )
    rank_window = Window.partitionBy(MINISTRY).orderBy(
        F.desc("total_restos_inscritos"), CODE
    )
    top_bodies = body_totals.withColumn(
        "posicao", F.row_number().over(rank_window)
    ).filter(F.col("posicao") <= top_n)
    ministry_totals = carry_over_rows.groupBy(MINISTRY).agg(
        total(CARRIED).alias("ministry_total")
    )
    share = percentage("total_restos_inscritos", "ministry_total")
    return top_bodies.join(ministry_totals, MINISTRY).select(
        *body_totals.columns, share.alias("percentual_do_ministerio"), "posicao"
    )


def spending_concentration(silver: DataFrame) -> DataFrame:
    """Rank all bodies with a positive total paid, and compute their share and cumulative share.

    Running totals are computed over the distinct totals, so tied bodies get the same rank and cumulative share.
    """
    paid = F.col("total_pago")
    tie_count = F.col("bodies_tied")
    body_totals = materialize(
        silver.filter(all_not_null(CODE))
        .groupBy(CODE)
        .agg(total(PAID).alias("total_pago"))
        .filter(paid > 0)
    )
    running_totals = with_running_totals(
        body_totals.groupBy("total_pago").agg(
            F.count("*").alias("bodies_tied"), total(paid).alias("paid_by_tied")
        ),
        {"bodies_so_far": tie_count, "pago_acumulado": F.col("paid_by_tied")},
        {"total_pago": F.desc},
    )
    grand_total = body_totals.agg(total(paid)).scalar()
    return join_lookup(body_totals, running_totals, ["total_pago"]).select(
        CODE,
        paid,
        (F.col("bodies_so_far") - tie_count + 1).alias("ranking_pago"),
        as_total("pago_acumulado").alias("pago_acumulado"),
        percentage(paid, grand_total).alias("percentual_do_total"),
        percentage("pago_acumulado", grand_total).alias("percentual_acumulado"),
    )


def identity_groups(silver: DataFrame) -> DataFrame:
    """Resolve codes to bodies by transitively grouping codes that ever shared a name within a ministry.

    Each code is linked only to the smallest code for each of its names, which avoids generating all pairs of codes.
    """
    name_keys = [MINISTRY, BODY]
    aliases = materialize(
        silver.filter(F.col(CODE) != "")
        .groupBy(CODE, *name_keys)
        .agg(total(PAID).alias(PAID))
    )
    shared_names = (
        aliases.filter(all_not_null(*name_keys))
        .groupBy(*name_keys)
        .agg(F.min(CODE).alias("first_code"), F.count("*").alias("n_codes"))
        .filter(F.col("n_codes") > 1)
    )
    edges = join_lookup(aliases, shared_names, name_keys).select(
        F.col(CODE).alias("a"), F.col("first_code").alias("b")
    )
    code_components = materialize(
        aliases.groupBy(CODE)
        .agg(total(PAID).alias(PAID))
        .join(connected_components(edges).withColumnRenamed("node", CODE), CODE, "left")
        .withColumn("component", F.coalesce("component", CODE))
    )
    groups = code_components.groupBy("component").agg(
        F.min(CODE).alias("group_code"),
        F.count("*").alias("group_size"),
        total(PAID).alias("group_total_pago"),
    )
    return join_lookup(code_components, groups, ["component"]).select(
        CODE, "group_code", "group_size", "group_total_pago"
    )
