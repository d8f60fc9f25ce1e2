"""Monthly time series analyses per body.

Rows are aggregated by body and month before any window function is applied, so window partition size
is bounded by the number of months, regardless of a body's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from erario.functions.columns import all_not_null
from erario.functions.measures import (
    as_total,
    percentage,
    percentage_of_positive,
    total,
    total_or_zero,
)
from erario.functions.times import month_index, value_months_earlier
from erario.reports.alerts import is_alert
from erario.schemas import (
    BUSINESS_KEY,
    CARRIED,
    CARRIED_PAID,
    CODE,
    COMMITTED,
    MONTH,
    PAID,
)

MIN_STREAK_MONTHS = 3
MIN_ANOMALY_MONTHS = 12
ANOMALY_DEVIATIONS = 5


def by_business_key(silver: DataFrame) -> GroupedData:
    return silver.filter(all_not_null(*BUSINESS_KEY)).groupBy(*BUSINESS_KEY)


def by_calendar_month(silver: DataFrame) -> GroupedData:
    """Group like ``by_business_key``, but truncate dates to the first day of the month."""
    return silver.filter(all_not_null(*BUSINESS_KEY)).groupBy(
        CODE, F.trunc(MONTH, "month").alias(MONTH)
    )


def body_month_window() -> WindowSpec:
    return Window.partitionBy(CODE).orderBy(MONTH)


def year_to_date(silver: DataFrame) -> DataFrame:
    """Compute year-to-date commitments, payments and execution rate, along with the rate a year earlier."""
    monthly = by_business_key(silver).agg(
        total_or_zero(COMMITTED).alias(COMMITTED), total_or_zero(PAID).alias(PAID)
    )
    ytd_window = Window.partitionBy(CODE, F.year(MONTH)).orderBy(MONTH)
    # Repartition by code only, so the year-to-date window and the prior-year lookup share one shuffle.
    ytd_totals = monthly.repartition(CODE).select(
        *BUSINESS_KEY,
        as_total(F.sum(COMMITTED).over(ytd_window)).alias("empenhado_acumulado"),
        as_total(F.sum(PAID).over(ytd_window)).alias("pago_acumulado"),
    )
    rates = ytd_totals.withColumn(
        "taxa_acumulada",
        percentage_of_positive("pago_acumulado", "empenhado_acumulado"),
    )
    return rates.withColumn(
        "taxa_ano_anterior",
        value_months_earlier("taxa_acumulada", 12, series=CODE, day=MONTH),
    )


def carry_over_balance(silver: DataFrame) -> DataFrame:
    """Compute each body's month-end unpaid carry-over balance, floored at zero, and any payments in excess of it.

    A balance floored at each step equals the running sum plus the largest deficit that sum has
    reached so far, so two running aggregates replace a recursive calculation.
    """
    monthly = by_business_key(silver).agg(
        total_or_zero(CARRIED).alias("inscritos"),
        total_or_zero(CARRIED_PAID).alias("pagos"),
    )
    running_net = F.col("net")
    history_window = body_month_window().rowsBetween(Window.unboundedPreceding, -1)
    unfloored_balance = running_net - F.least(
        F.min(running_net).over(history_window), F.lit(0)
    )
    return (
        monthly.withColumn(
            "net",
            as_total(
                F.sum(F.col("inscritos") - F.col("pagos")).over(body_month_window())
            ),
        )
        .withColumn("unfloored", unfloored_balance)
        .select(
            *monthly.columns,
            as_total(F.greatest("unfloored", F.lit(0))).alias("saldo"),
            as_total(F.greatest(-F.col("unfloored"), F.lit(0))).alias("pago_sem_saldo"),
        )
    )


def alert_streaks(silver: DataFrame, min_months: int = MIN_STREAK_MONTHS) -> DataFrame:
    """Find each body's streaks of at least ``min_months`` consecutive calendar months with a carry-over alert."""
    monthly = by_calendar_month(silver).agg(
        total(CARRIED).alias(CARRIED),
        percentage(total(CARRIED), total(COMMITTED)).alias("percentual"),
    )
    # Gaps and islands: month index minus row number is constant within a streak, so it identifies the streak.
    streak_id = month_index(MONTH) - F.row_number().over(body_month_window())
    return (
        monthly.filter(is_alert("percentual"))
        .withColumn("run", streak_id)
        .groupBy(CODE, "run")
        .agg(
            F.min(MONTH).alias("primeiro_mes"),
            F.max(MONTH).alias("ultimo_mes"),
            F.count("*").cast("int").alias("qtd_meses"),
            F.max("percentual").alias("pior_percentual"),
            total(CARRIED).alias("total_restos"),
        )
        .filter(F.col("qtd_meses") >= min_months)
        .drop("run")
    )


def payment_anomalies(
    silver: DataFrame,
    mad_threshold: int = ANOMALY_DEVIATIONS,
    min_months: int = MIN_ANOMALY_MONTHS,
) -> DataFrame:
    """Find monthly payments more than ``mad_threshold`` median absolute deviations (MAD) from the body's median.

    Medians are robust to the outliers being detected. Comparisons use exact decimals.
    """
    monthly = by_business_key(silver.filter(all_not_null(PAID))).agg(
        total(PAID).alias("pago")
    )
    with_counts = monthly.withColumn(
        "n_months", F.count("*").over(Window.partitionBy(CODE))
    )
    with_medians = _with_median(
        with_counts.filter(F.col("n_months") >= min_months), "mediana", of="pago"
    )
    deviation = F.col("pago") - F.col("mediana")
    mad = F.col("desvio")
    with_mad = _with_median(
        with_medians.withColumn("distance", F.abs(deviation)), "desvio", of="distance"
    )
    return with_mad.filter(
        (mad > 0) & (F.col("distance") > mad * mad_threshold)
    ).select(
        *BUSINESS_KEY,
        "pago",
        F.col("mediana").cast("double"),
        mad.cast("double"),
        (deviation.cast("double") / mad.cast("double")).alias("score"),
    )


def _with_median(monthly: DataFrame, output_column: str, of: str) -> DataFrame:
    """Add the per-body median of a decimal column. Spark's built-in ``median`` would round it to a double."""
    is_middle_row = F.abs(F.col("place") * 2 - F.col("n_months") - 1) <= 1
    body_window = Window.partitionBy(CODE)
    ranked = monthly.withColumn("place", F.row_number().over(body_window.orderBy(of)))
    return ranked.withColumn(
        output_column,
        F.avg(F.when(is_middle_row, F.col(of))).over(body_window).cast("decimal(33,4)"),
    )
