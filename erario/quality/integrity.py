"""Cross-row integrity checks: duplicate keys, orphan values, missing months, name variants, payment reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.columns import all_not_null
from erario.functions.measures import as_total, percentage, total, total_or_zero
from erario.functions.text import normalize_name
from erario.functions.times import month_index
from erario.operators.lookup import join_lookup
from erario.operators.merge import figures
from erario.quality.rules import RelationshipRule, find_orphan_values
from erario.quality.suites import SILVER
from erario.schemas import (
    AMOUNT_COLUMNS,
    BUSINESS_KEY,
    CODE,
    GOLD_KEY,
    MINISTRY,
    MINISTRY_TEXT,
    MONTH,
    PAID,
    ROW_ID,
)
from erario.session import materialize

RAW_RELATIONSHIPS = (
    RelationshipRule(
        MINISTRY_TEXT, parent=SILVER, parent_column=MINISTRY, name="ministry"
    ),
    RelationshipRule(CODE, parent=SILVER, parent_column=CODE, name="code"),
)


def find_duplicate_silver_keys(silver: DataFrame) -> DataFrame:
    """Find duplicate business keys (agency and month) and the amount by which the duplicates overstate payments."""
    key_stats = (
        silver.filter(all_not_null(*BUSINESS_KEY))
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(figures(AMOUNT_COLUMNS)).alias("n_versions"),
            total(PAID).alias("total_pago"),
            F.max(PAID).alias("max_pago"),
        )
    )
    return key_stats.filter(F.col("n_rows") > 1).withColumn(
        "excess_pago", as_total(F.col("total_pago") - F.col("max_pago"))
    )


def find_raw_orphan_values(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Find raw ministry names and agency codes that have no match in the silver table after trimming."""
    trimmed = raw.withColumns(
        {rule.column: F.trim(rule.column) for rule in RAW_RELATIONSHIPS}
    )
    first_row_id = F.min(ROW_ID).alias("first_linha_id")
    orphans = [
        find_orphan_values(trimmed, rule, silver, first_row_id).select(
            F.lit(rule.name).alias("relation"), "*"
        )
        for rule in RAW_RELATIONSHIPS
    ]
    return reduce(DataFrame.union, orphans)


def find_missing_months(silver: DataFrame) -> DataFrame:
    """Find gaps between each agency's reported months, with one row per range of consecutive missing months."""
    reported = (
        silver.filter(all_not_null(*BUSINESS_KEY))
        .select(CODE, F.trunc(MONTH, "month").alias(MONTH))
        .distinct()
    )
    return (
        reported.withColumn(
            "next_report", F.lead(MONTH).over(Window.partitionBy(CODE).orderBy(MONTH))
        )
        .select(
            CODE,
            F.add_months(MONTH, 1).alias("gap_start"),
            F.add_months("next_report", -1).alias("gap_end"),
            (month_index("next_report") - month_index(MONTH) - 1).alias(
                "months_missing"
            ),
        )
        .filter(F.col("months_missing") > 0)
    )


def find_name_variants(silver: DataFrame) -> DataFrame:
    """Find ministry names that differ only in case, accents or spacing, each with its most frequent spelling."""
    spellings = materialize(
        silver.filter(all_not_null(MINISTRY))
        .groupBy(MINISTRY)
        .agg(F.count("*").alias("n_rows"), total(PAID).alias("total_pago"))
        .withColumn("family", normalize_name(MINISTRY))
    )
    most_frequent = F.min(F.struct(-F.col("n_rows"), MINISTRY))[MINISTRY]
    name_groups = spellings.groupBy("family").agg(
        most_frequent.alias("usual_name"), F.count("*").alias("n_spellings")
    )
    variants = join_lookup(
        spellings, name_groups.filter(F.col("n_spellings") > 1), ["family"]
    )
    return variants.select(MINISTRY, "usual_name", "n_rows", "total_pago")


def reconcile_monthly_payments(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Reconcile monthly payments between the silver table and its gold aggregate.

    ``pago_sem_chave`` is the amount paid in rows with a null ministry or month, which are excluded from gold. Any
    remaining difference is reported as ``pago_inexplicado`` and means that the aggregate is stale.
    """
    silver_payments = silver.select(
        MONTH, PAID, F.when(~all_not_null(*GOLD_KEY), F.col(PAID)).alias("keyless")
    )
    combined = silver_payments.unionByName(
        gold.select(MONTH, "total_pago"), allowMissingColumns=True
    )
    silver_total, gold_total, null_key_total = map(
        total_or_zero, (PAID, "total_pago", "keyless")
    )
    return combined.groupBy(MONTH).agg(
        silver_total.alias("pago_silver"),
        gold_total.alias("pago_gold"),
        null_key_total.alias("pago_sem_chave"),
        as_total(silver_total - gold_total - null_key_total).alias("pago_inexplicado"),
        percentage(gold_total, silver_total).alias("percentual_coberto"),
    )
