"""K-means clustering of ticker-years by risk and return."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
)

from tickerlake.sources.layers import YEAR_KEY
from tickerlake.sources.workspace import materialize

log = logging.getLogger(__name__)

CLUSTER_COUNT = 5

_FEATURES = ("tsr", "annual_volatility")
_SEEDS = range(5)
_MAX_ITERATIONS = 500


def risk_return_clusters(
    yearly_facts_df: DataFrame, cluster_count: int = CLUSTER_COUNT
) -> DataFrame:
    """Assign a cluster to each ticker-year that has both features. Cluster ids are ordered by ascending volatility."""
    features_df = materialize(yearly_facts_df.select(*YEAR_KEY, *_FEATURES).dropna())
    agg_funcs = (avg, stddev_pop, F.min, F.max)
    feature_stats = features_df.agg(
        *(array(*(func(name) for func in agg_funcs)) for name in _FEATURES)
    ).first()
    if all(low == high for _, _, low, high in feature_stats):
        return features_df.withColumn("cluster_id", lit(0))

    scaled_features = [
        (col(name) - mean) / stddev if low < high else lit(0.0)
        for name, (mean, stddev, low, high) in zip(
            _FEATURES, feature_stats, strict=True
        )
    ]
    centroids = _fit_centroids(
        features_df.select(array_to_vector(array(*scaled_features)).alias("features")),
        cluster_count,
    )
    return features_df.withColumn(
        "cluster_id", _nearest_centroid(scaled_features, centroids)
    )


def _fit_centroids(features_df: DataFrame, cluster_count: int) -> list[list[float]]:
    """Run k-means to convergence, retrying with a new seed in the rare case that a cluster is empty."""
    for seed in _SEEDS:
        model = KMeans(
            k=cluster_count, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-4
        ).fit(features_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        if all(model.summary.clusterSizes[: len(centroids)]):
            break
    if model.summary.numIter == _MAX_ITERATIONS:
        log.warning("the profiles were still moving after %d passes", _MAX_ITERATIONS)
    return sorted(centroids, key=lambda centroid: centroid[::-1])


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (value - coordinate) ** 2
            for value, coordinate in zip(features, centroid, strict=True)
        )

    distances = array(*map(squared_distance, centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
