"""Model tests for holdout accuracy, data leakage and edge-case inputs."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from erario.analytics.forecast import forecast_payments
from erario.analytics.peers import cluster_peer_groups
from erario.analytics.risk import predict_alert_probabilities
from erario.schemas import BUSINESS_KEY, CARRIED, CODE, MONTH, PAID
from erario.sources import inputs
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import month_from_offset, typed_row, make_silver_df

JULY = date(2025, 7, 1)
KEY = list(BUSINESS_KEY)
MONTHLY_SUMS_SQL = """
SELECT orgao_subordinado_cod, date_trunc('month', mes_ano_dt)::DATE AS mes_ano_dt,
    (date_trunc('month', mes_ano_dt) + INTERVAL 1 MONTH)::DATE AS next_month, coalesce(sum(valor_pago), 0) AS paid,
    if(sum(valor_empenhado) > 0, coalesce(sum(restos_a_pagar_inscritos), 0) / sum(valor_empenhado), 0) AS ratio
FROM despesas_silver WHERE orgao_subordinado_cod IS NOT NULL AND mes_ano_dt IS NOT NULL GROUP BY 1, 2, 3
"""
PROFILES_SQL = """
SELECT orgao_subordinado_cod, least(2, greatest(0, sum(valor_pago) / sum(valor_empenhado))),
    least(2, greatest(0, sum(restos_a_pagar_inscritos) / sum(valor_empenhado)))
FROM despesas_silver WHERE orgao_subordinado_cod IS NOT NULL GROUP BY 1 HAVING sum(valor_empenhado) > 0
"""


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_monthly_sums(data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(MONTHLY_SUMS_SQL, data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_forecasts_cover_every_body_with_a_year_of_history(spark, data_dir):
    monthly_pdf = query_monthly_sums(data_dir)
    month_counts = monthly_pdf[monthly_pdf[MONTH] < JULY][CODE].value_counts()
    paid_by_key = monthly_pdf.set_index(KEY).paid.to_dict()
    keys = [
        (code, date(2025, month, 1))
        for code in month_counts[month_counts >= 12].index
        for month in range(7, 13)
    ]
    forecasts = forecast_payments(inputs.SILVER.read(spark, data_dir), JULY).collect()
    assert_same_rows(
        [row[:3] for row in forecasts], [(*key, paid_by_key.get(key)) for key in keys]
    )
    assert np.isfinite([row.pago_previsto for row in forecasts]).all()


def test_forecasts_beat_mean_baseline_on_holdout_months(spark, sample_dir):
    monthly_pdf = query_monthly_sums(sample_dir).astype({"paid": float})
    train_means = monthly_pdf[monthly_pdf[MONTH] < JULY].groupby(CODE).paid.mean()
    holdout_pdf = (
        forecast_payments(inputs.SILVER.read(spark, sample_dir), JULY)
        .toPandas()
        .dropna()
    )
    actual = holdout_pdf.pago_real.astype(float)

    def compute_smape(forecast: pd.Series) -> float:
        return (
            ((forecast - actual).abs() / (forecast.abs() + actual.abs()))
            .fillna(0)
            .mean()
        )

    assert compute_smape(holdout_pdf.pago_previsto) <= 0.9 * compute_smape(
        holdout_pdf[CODE].map(train_means)
    )


def test_forecasts_are_independent_of_future_data_and_row_order(spark, sample_dir):
    silver_df = inputs.SILVER.read(spark, sample_dir)
    history_df = silver_df.where(F.col(MONTH) < JULY).repartition(3, PAID)
    with_future, without_future = (
        forecast_payments(df, JULY).drop("pago_real").collect()
        for df in (silver_df, history_df)
    )
    assert sorted(with_future) == sorted(without_future)


def test_forecasts_capture_december_seasonality(spark):
    rows = [
        typed_row("peaking", month_from_offset(n), paid=200 if n % 12 == 11 else 100)
        for n in range(42)
    ]
    rows += [typed_row("idle", month_from_offset(n), paid=None) for n in range(12)]
    forecasts = sorted(forecast_payments(make_silver_df(spark, rows), JULY).collect())
    assert [row.pago_previsto for row in forecasts] == pytest.approx(
        [0] * 6 + [100] * 5 + [200], rel=1e-4
    )


def test_alert_probabilities_cover_every_month_with_prior_month_data(spark, data_dir):
    monthly_pdf = query_monthly_sums(data_dir)
    next_month_keys = set(zip(monthly_pdf[CODE], monthly_pdf.next_month))
    expected = [
        (code, month, ratio > 0.25)
        for code, month, ratio in zip(
            monthly_pdf[CODE], monthly_pdf[MONTH], monthly_pdf.ratio
        )
        if month.year == 2025 and (code, month) in next_month_keys
    ]
    predictions = predict_alert_probabilities(
        inputs.SILVER.read(spark, data_dir), 2025
    ).collect()
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row.probabilidade <= 1 for row in predictions)


def test_alert_probabilities_beat_lagged_ratio_on_holdout_year(spark, sample_dir):
    lagged_pdf = (
        query_monthly_sums(sample_dir)
        .drop(columns=MONTH)
        .rename(columns={"next_month": MONTH})
    )
    holdout_pdf = (
        predict_alert_probabilities(inputs.SILVER.read(spark, sample_dir), 2025)
        .toPandas()
        .merge(lagged_pdf, on=KEY)
    )
    labels = holdout_pdf.em_alerta
    assert (
        compute_roc_auc(labels, holdout_pdf.probabilidade)
        >= compute_roc_auc(labels, holdout_pdf.ratio) + 0.03
    )
    assert ((holdout_pdf.probabilidade - labels) ** 2).mean() < labels.var(ddof=0)


def test_alert_probabilities_have_no_target_leakage(spark, sample_dir):
    silver_df = inputs.SILVER.read(spark, sample_dir)
    masked_df = silver_df.withColumn(
        CARRIED, F.when(F.col(MONTH) < JULY, F.col(CARRIED))
    )
    original_scores, masked_scores = (
        [
            row.probabilidade
            for row in sorted(
                predict_alert_probabilities(df, 2025)
                .where(F.col(MONTH) <= JULY)
                .collect()
            )
        ]
        for df in (silver_df, masked_df)
    )
    assert masked_scores == pytest.approx(original_scores, abs=1e-9)


def test_peer_group_clustering_converges(spark, data_dir):
    assignments = cluster_peer_groups(inputs.SILVER.read(spark, data_dir)).collect()
    assert_same_rows(
        [row[:3] for row in assignments], run_sql(PROFILES_SQL, data_dir)[1]
    )
    if not assignments:
        return
    points = np.array([row[1:3] for row in assignments])
    assigned_centroids = np.array([row[4:] for row in assignments])
    clusters = np.array([row.cluster for row in assignments])
    centroid_distances = np.linalg.norm(points - assigned_centroids, axis=1)
    assert set(clusters) == {0, 1, 2, 3}
    for cluster in range(4):
        (centroid,) = np.unique(assigned_centroids[clusters == cluster], axis=0)
        assert centroid == pytest.approx(
            points[clusters == cluster].mean(axis=0), abs=0.01
        )
        assert (
            np.linalg.norm(points - centroid, axis=1) >= centroid_distances - 0.01
        ).all()
    assert (centroid_distances**2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("payments", [[50], [50, 60], [50, "50.01", "50.02", 900]])
def test_few_distinct_profiles_get_one_cluster_each(spark, payments):
    rows = [
        typed_row(str(n), paid=paid) for n, paid in enumerate([50] * 300 + payments)
    ]
    assignments = cluster_peer_groups(make_silver_df(spark, rows)).collect()
    assert {row.cluster for row in assignments} == set(range(len(payments)))
    assert [row.centro_execucao for row in assignments] == pytest.approx(
        [row.execucao for row in assignments]
    )
