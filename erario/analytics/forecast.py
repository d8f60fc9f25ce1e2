"""Forecast each body's monthly payments as its recent level multiplied by a monthly seasonal factor."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.analytics.series import by_calendar_month
from erario.functions.columns import all_not_null
from erario.functions.measures import clamp, total_or_zero
from erario.functions.times import month_index
from erario.schemas import CODE, MONTH, PAID

MIN_HISTORY_MONTHS = 12
# Exponential decay for a body's level: the weight of each month relative to the following month.
MONTHLY_DECAY = 0.85
# Payments are clamped to within this distance of the body's median, on the natural log scale.
MAX_LOG_OFFSET = 1.0


def forecast_payments(
    silver: DataFrame, first_month: date, horizon: int = 6
) -> DataFrame:
    """Return forecasts and any actual payments from ``first_month`` onwards for each body with a year of history.

    The model is fitted only on months before ``first_month``, so the actuals serve as a holdout set.
    Payments are heavy-tailed, so the model uses the logarithms of positive payments. The twelve
    seasonal factors are pooled across bodies, as individual histories are too short to estimate them.
    A body with no positive past payments gets a forecast of zero.
    """
    monthly = _with_offsets(
        by_calendar_month(silver).agg(total_or_zero(PAID).alias(PAID)), first_month
    )
    seasonal_offset = _seasonal_offset(monthly)

    age_months = month_index("last_paid") - month_index(MONTH)
    weighted = monthly.withColumns(
        {
            "weight": F.when(all_not_null("offset"), F.pow(MONTHLY_DECAY, age_months)),
            "adjusted": F.col("offset") - seasonal_offset,
        }
    )
    level = F.max("typical") + _deterministic_sum(
        F.col("weight") * F.col("adjusted")
    ) / _deterministic_sum(F.col("weight"))
    actuals = [
        _actual_payment(F.add_months(F.lit(first_month), step))
        for step in range(horizon)
    ]
    return (
        weighted.groupBy(CODE)
        .agg(level.alias("level"), F.array(*actuals).alias("coming"))
        .select(CODE, "level", F.inline("coming"))
        .withColumn(
            "pago_previsto", F.zeroifnull(F.exp(F.col("level") + seasonal_offset))
        )
        .drop("level")
    )


def _with_offsets(monthly: DataFrame, first_month: date) -> DataFrame:
    """Keep bodies with enough history and add each past payment's clamped log offset from the body's median."""
    is_history = F.col(MONTH) < first_month
    log_paid = F.when(is_history & (F.col(PAID) > 0), F.log(PAID))
    body_window = Window.partitionBy(CODE)
    with_stats = monthly.withColumns(
        {
            "history": F.count_if(is_history).over(body_window),
            "typical": F.median(log_paid).over(body_window),
            "last_paid": F.max(F.when(log_paid.isNotNull(), F.col(MONTH))).over(
                body_window
            ),
        }
    )
    offset = clamp(log_paid - F.col("typical"), -MAX_LOG_OFFSET, MAX_LOG_OFFSET)
    return with_stats.filter(F.col("history") >= MIN_HISTORY_MONTHS).withColumn(
        "offset", offset
    )


def _seasonal_offset(monthly: DataFrame) -> Column:
    """Return an expression that looks up the mean offset across all bodies for a row's month of the year."""
    mean_offset = _deterministic_sum(F.col("offset")) / F.count("offset")
    seasonal_offsets = monthly.groupBy(F.month(MONTH).alias("month")).agg(
        mean_offset.alias("season")
    )
    offset_by_month = seasonal_offsets.agg(
        F.map_from_entries(F.collect_list(F.struct("month", "season")))
    ).scalar()
    return F.zeroifnull(F.try_element_at(offset_by_month, F.month(MONTH)))


def _actual_payment(month: Column) -> Column:
    return F.struct(
        month.alias(MONTH),
        F.max(F.when(F.col(MONTH) == month, F.col(PAID))).alias("pago_real"),
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum small doubles in fixed point so the result is independent of row order."""
    return F.sum(F.rint(value * 1e6).cast("long")) / 1e6
