"""Query entry points that run each analysis on the silver table in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from erario.analytics import (
    audit,
    bodies,
    estimates,
    forecast,
    ministries,
    peers,
    risk,
    series,
)
from erario.sources import inputs

FIRST_FORECAST_MONTH = date(2025, 7, 1)
PREDICTED_YEAR = 2025


def efficiency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ministry on its execution and carry-over rates, independently of its size."""
    return ministries.efficiency_scores(inputs.SILVER.read(spark, data_dir))


def lowest_execution_ministries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten ministries with the lowest budget execution rate in each year."""
    return ministries.lowest_execution(inputs.SILVER.read(spark, data_dir))


def spending_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spending totals by body, ministry, year and overall."""
    return ministries.spending_rollup(inputs.SILVER.read(spark, data_dir))


def restos_top_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five bodies per ministry by total carry-over."""
    return bodies.top_bodies_by_carry_over(inputs.SILVER.read(spark, data_dir))


def over_execution_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bodies whose payments exceeded their commitments in a year."""
    return bodies.over_execution(inputs.SILVER.read(spark, data_dir))


def body_spending_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bodies by amount paid, with their share and cumulative share."""
    return bodies.spending_concentration(inputs.SILVER.read(spark, data_dir))


def body_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each code to a body across code and name changes, and include that body's total paid."""
    return bodies.identity_groups(inputs.SILVER.read(spark, data_dir))


def execution_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each body's year-to-date execution, with the rate for the same month of the prior year."""
    return series.year_to_date(inputs.SILVER.read(spark, data_dir))


def restos_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each body's running balance of unpaid carry-over by month."""
    return series.carry_over_balance(inputs.SILVER.read(spark, data_dir))


def alert_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each body's streaks of three or more consecutive months with a carry-over alert."""
    return series.alert_streaks(inputs.SILVER.read(spark, data_dir))


def spending_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each body's monthly payments."""
    return series.payment_anomalies(inputs.SILVER.read(spark, data_dir))


def approx_distinct_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting bodies per ministry and year, with subtotals."""
    return estimates.estimate_distinct_bodies(inputs.SILVER.read(spark, data_dir))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of payments per ministry and year."""
    return estimates.estimate_payment_quantiles(inputs.SILVER.read(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible two percent sample of body-months, stratified by ministry."""
    return audit.audit_sample(inputs.SILVER.read(spark, data_dir))


def payment_forecast(
    spark: SparkSession, data_dir: str, first_month: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Return a six-month payment forecast for each body, alongside the held-out actuals."""
    return forecast.forecast_payments(inputs.SILVER.read(spark, data_dir), first_month)


def alert_risk_model(
    spark: SparkSession, data_dir: str, year: int = PREDICTED_YEAR
) -> DataFrame:
    """Predict each body's one-month-ahead carry-over alert probability for each month of ``year``."""
    return risk.predict_alert_probabilities(inputs.SILVER.read(spark, data_dir), year)


def body_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bodies into four peer groups by the shares of their commitments that are paid and carried over."""
    return peers.cluster_peer_groups(inputs.SILVER.read(spark, data_dir))
