"""Cluster bodies into peer groups by the shares of their commitments that are paid and carried over."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.columns import all_not_null
from erario.functions.measures import clamp, total_or_zero
from erario.schemas import CARRIED, CODE, COMMITTED, PAID
from erario.session import materialize

# Maps each profile feature to its amount column. The feature is that amount as a share of commitments.
PROFILE_FEATURES = {"execucao": PAID, "restos": CARRIED}
MAX_SHARE = 2.0
MAX_FIT_ATTEMPTS = 10


def cluster_peer_groups(silver: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return the profile features, k-means cluster and centroid for each body with positive commitments."""
    shares = [
        clamp(F.col(amount) / F.col(COMMITTED), 0.0, MAX_SHARE).alias(name)
        for name, amount in PROFILE_FEATURES.items()
    ]
    profiles = materialize(
        silver.filter(all_not_null(CODE))
        .groupBy(CODE)
        .agg(
            *(
                total_or_zero(amount).cast("double").alias(amount)
                for amount in (COMMITTED, *PROFILE_FEATURES.values())
            )
        )
        .filter(F.col(COMMITTED) > 0)
        .select(CODE, *shares)
    )
    distinct_profiles = profiles.select(*PROFILE_FEATURES).distinct().take(n_clusters)
    if len(distinct_profiles) > 1:
        features = profiles.withColumn(
            "features", array_to_vector(F.array(*PROFILE_FEATURES))
        )
        model = _fit_kmeans(features, len(distinct_profiles))
        centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
        clustered = model.transform(features).withColumn(
            "centre", centroids[F.col("cluster")]
        )
    else:
        clustered = profiles.withColumns(
            {"cluster": F.lit(0), "centre": F.array(*PROFILE_FEATURES)}
        )
    centroid = [
        F.col("centre")[i].alias(f"centro_{name}")
        for i, name in enumerate(PROFILE_FEATURES)
    ]
    return clustered.select(*profiles.columns, "cluster", *centroid)


def _fit_kmeans(features: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for seed in range(MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=n_clusters - 1,
            maxIter=100,
            predictionCol="cluster",
        ).fit(features)
        if len(model.clusterCenters()) == n_clusters and all(
            model.summary.clusterSizes
        ):
            break
    return model
