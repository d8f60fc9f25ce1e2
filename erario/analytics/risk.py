"""Predict carry-over alerts from each body's monthly history."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.analytics.series import by_calendar_month, body_month_window
from erario.functions.measures import total_or_zero
from erario.reports.alerts import ALERT_THRESHOLD
from erario.schemas import BUSINESS_KEY, CARRIED, COMMITTED, MONTH
from erario.session import materialize

FEATURES = ("last_ratio", "recent_ratio", "usual_ratio", "alert_share")
RECENT_MONTHS = 3
# Cap the ratio: values far above the alert threshold add no signal and would dominate the means.
MAX_RATIO = 0.6


def predict_alert_probabilities(silver: DataFrame, year: int) -> DataFrame:
    """Return the alert label and predicted probability for each body-month in ``year`` that follows a reported month.

    A logistic regression is trained on earlier years, so ``year`` serves as the holdout set.
    """
    examples = materialize(
        build_monthly_features(silver.filter(F.col(MONTH) < date(year + 1, 1, 1)))
    )
    is_holdout = F.year(MONTH) == year
    probability = _fit_alert_probability(examples.filter(~is_holdout))
    return examples.filter(is_holdout).select(
        *BUSINESS_KEY, "em_alerta", probability.alias("probabilidade")
    )


def build_monthly_features(silver: DataFrame) -> DataFrame:
    """Build the alert label for each body-month, with ``FEATURES`` computed only from the body's earlier months.

    The ratio is carry-over divided by commitments. Months lacking either are uninformative and excluded from its means.
    """
    committed = total_or_zero(COMMITTED)
    carried = total_or_zero(CARRIED)
    ratio = F.least(carried.cast("double") / committed.cast("double"), F.lit(MAX_RATIO))
    monthly = by_calendar_month(silver).agg(
        ((committed > 0) & (carried * 100 > committed * ALERT_THRESHOLD)).alias(
            "em_alerta"
        ),
        F.when((committed > 0) & (carried > 0), ratio).alias("ratio"),
    )
    history_window = body_month_window().rowsBetween(Window.unboundedPreceding, -1)
    historical_mean = F.zeroifnull(F.avg("ratio").over(history_window))
    recent_mean = F.coalesce(
        F.avg("ratio").over(body_month_window().rowsBetween(-RECENT_MONTHS, -1)),
        historical_mean,
    )
    features = monthly.withColumns(
        {
            "last_ratio": F.coalesce(
                F.lag("ratio").over(body_month_window()), recent_mean
            ),
            "recent_ratio": recent_mean,
            "usual_ratio": historical_mean,
            "alert_share": F.avg(F.col("em_alerta").cast("int")).over(history_window),
            "follows_report": F.lag(MONTH).over(body_month_window())
            == F.add_months(MONTH, -1),
        }
    )
    return features.filter("follows_report").select(
        *BUSINESS_KEY, "em_alerta", *FEATURES
    )


def _fit_alert_probability(training: DataFrame) -> Column:
    """Fit the model and return it as a column expression. Fall back to ``alert_share`` if either class is missing."""
    n_examples, n_alerts = training.agg(F.count("*"), F.count_if("em_alerta")).first()
    if n_alerts in (0, n_examples):
        return F.col("alert_share")
    labelled = training.select(
        F.col("em_alerta").cast("double").alias("label"),
        array_to_vector(F.array(*FEATURES)).alias("features"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
