"""A quality classifier: regularised quadratic discriminant analysis of document statistics (Friedman, 1989).

Each class is modelled as a Gaussian over log-transformed text ratios. A single aggregation computes the moments of
both classes. The covariances are shrunk and factorised once, and the factors are embedded in a Spark expression, so
scoring needs no Python UDF.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.columns import (
    unique_column_name,
    text_or_empty,
    with_column_computed_once,
)
from erario.llm.labels import sample_labelled_texts
from erario.llm.text_statistics import RATIOS, text_counts

# Pseudocounts equivalent to ten typical words, added to every text to avoid extreme ratios in short ones.
_PRIOR_COUNTS = {"n_words": 10, "word_chars": 50, "n_lines": 1, "n_capitals": 1}

# Scale of the log1p transform, which flattens out for ratios below this value as they are effectively zero.
_SMALL_RATIO = 0.05
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True, eq=False)
class GaussianClass:
    prior: float
    mean: np.ndarray
    covariance: np.ndarray

    @cached_property
    def cholesky(self) -> np.ndarray:
        return np.linalg.cholesky(self.covariance)

    def log_density(self, features: Column) -> Column:
        """Return log(prior * density) up to an additive constant.

        Whitening with the inverse Cholesky factor reduces the Mahalanobis distance to a Euclidean one.
        """
        inverse = np.linalg.inv(self.cholesky)
        squared_distance = F.lit(0.0)
        for index, (row, centre) in enumerate(
            zip(inverse.tolist(), (inverse @ self.mean).tolist())
        ):
            squared_distance += F.pow(
                sum(features[j] * row[j] for j in range(index + 1)) - centre, 2
            )
        return (
            math.log(self.prior)
            - float(np.log(np.diag(self.cholesky)).sum())
            - squared_distance / 2
        )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    bad: GaussianClass
    good: GaussianClass

    def probability(self, features: Column) -> Column:
        """Return the posterior probability of the good class."""
        return 1 / (
            1 + F.exp(self.bad.log_density(features) - self.good.log_density(features))
        )


def quality_features(counts: Column) -> Column:
    """Return the smoothed, log-transformed ``RATIOS`` of a text's counts as a feature array."""

    def smooth(name: str) -> Column:
        return counts[name] + _PRIOR_COUNTS.get(name, 0)

    return F.array(
        *(
            F.log1p(smooth(numer) / smooth(denom) / _SMALL_RATIO)
            for numer, denom in RATIOS.values()
        )
    )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
) -> QuadraticDiscriminant:
    """Fit the discriminant on up to ``max_examples`` documents labelled 1 (good) or 0 (bad) in ``labels``."""
    counts_df = with_column_computed_once(
        sample_labelled_texts(docs, labels, label, max_examples),
        "counts",
        text_counts(F.col("text")),
    )
    return fit_discriminant(
        with_column_computed_once(
            counts_df, "features", quality_features(F.col("counts"))
        ),
        len(RATIOS),
    )


def fit_discriminant(
    examples: DataFrame, n_features: int, pooling: float = 0.1, shrinkage: float = 0.1
) -> QuadraticDiscriminant:
    """Fit the discriminant on rows with a ``features`` array and a 0/1 ``label``.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards the pooled
    diagonal by ``shrinkage``. A class with no examples uses the other's mean and covariance, so the score reduces to
    the smoothed fraction of good examples, or 0.5 for empty input.
    """
    features = F.col("features")
    lower_indices = list(zip(*map(np.ndarray.tolist, np.tril_indices(n_features))))
    moments_df = examples.groupBy("label").agg(
        F.count("*"),
        F.array(*(F.avg(features[i]) for i in range(n_features))),
        F.array(*(F.avg(features[i] * features[j]) for i, j in lower_indices)),
    )
    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    for label, count, mean, second_moments in moments_df.collect():
        counts[label], means[label] = count, mean
        for (i, j), second_moment in zip(lower_indices, second_moments):
            covariances[label, i, j] = covariances[label, j, i] = (
                second_moment - mean[i] * mean[j]
            )
    for missing_label in np.flatnonzero(counts == 0):
        means[missing_label], covariances[missing_label] = (
            means[1 - missing_label],
            covariances[1 - missing_label],
        )

    priors = (counts + 1) / (counts.sum() + 2)
    pooled = np.average(covariances, axis=0, weights=priors)
    blended = (1 - pooling) * covariances + pooling * pooled
    shrunk = (1 - shrinkage) * blended + np.diag(
        shrinkage * np.diag(pooled) + _MIN_VARIANCE
    )
    return QuadraticDiscriminant(*map(GaussianClass, priors.tolist(), means, shrunk))


def with_quality_score(
    docs: DataFrame, model: QuadraticDiscriminant, output_col: str = "quality"
) -> DataFrame:
    """Add the probability that the full text is good, without a shuffle. All texts with no words get the same score."""
    temp_col = unique_column_name(docs, "features")
    counts_df = with_column_computed_once(docs, temp_col, text_counts(text_or_empty()))
    features_df = with_column_computed_once(
        counts_df, temp_col, quality_features(F.col(temp_col))
    )
    return features_df.withColumn(output_col, model.probability(F.col(temp_col))).drop(
        temp_col
    )
