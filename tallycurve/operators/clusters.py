"""k-means clustering of vectors using Spark ML."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    element_at,
    lit,
    sqrt,
    transform,
    zip_with,
)

from tallycurve.runtime import run_concurrently, materialize

Centroid = list[float]

# k-means can converge to a poor local optimum, so run it once per seed and keep the best fit.
_SEEDS = range(1, 5)


def cluster_vectors(
    df: DataFrame, vector_column: str, dimension: int, k: int
) -> tuple[DataFrame, DataFrame]:
    """Assign rows to ``k`` non-empty clusters, or fewer if there are fewer distinct vectors.

    Returns the rows with their ``cluster`` and ``distance`` to its centroid, and the centroids.
    Each centroid is the mean of its rows. Clusters are numbered from 1, ordered by the last
    element of their centroid.
    """
    input_df = materialize(df)
    vector = col(vector_column)
    if input_df.isEmpty():
        empty_df = input_df.withColumns({"cluster": lit(1), "distance": lit(0.0)})
        return empty_df, empty_df.select("cluster", vector.alias("centre"))

    centroids = _fit_best_centroids(input_df, vector_column, k)
    means = _cluster_means(input_df, vector, dimension, centroids)
    while len(means) < k:
        centroids = [centroids[index] for index in sorted(means)]
        min_sq_dist = array_min(_squared_distances(vector, centroids))
        farthest = (
            input_df.filter(min_sq_dist > 0)
            .orderBy(min_sq_dist.desc(), vector)
            .select(vector)
            .first()
        )
        centroids += farthest or []
        means = _cluster_means(input_df, vector, dimension, centroids)
        if farthest is None:
            break

    order = sorted(means, key=lambda index: means[index][::-1])
    centroid = element_at(
        _centroids_literal([means[index] for index in order]), col("cluster")
    )
    cluster_ids = lit([order.index(index) + 1 for index in range(len(centroids))])
    assigned_df = input_df.withColumn(
        "cluster", cluster_ids[_nearest_centroid_index(vector, centroids)]
    )
    clusters_df = df.sparkSession.range(1, len(order) + 1, numPartitions=1)
    return (
        assigned_df.withColumn("distance", sqrt(_squared_distance(vector, centroid))),
        clusters_df.select(col("id").cast("int").alias("cluster")).withColumn(
            "centre", centroid
        ),
    )


def _fit_best_centroids(df: DataFrame, vector_column: str, k: int) -> list[Centroid]:
    features_df = df.select(array_to_vector(col(vector_column)).alias("features"))

    def fit(seed: int) -> tuple[float, list[Centroid]]:
        # The block solver fails when initialization finds fewer than k distinct centroids.
        model = KMeans(k=k, seed=seed, maxIter=100, solver="row").fit(features_df)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    return min(
        run_concurrently(df.sparkSession, *(partial(fit, seed) for seed in _SEEDS))
    )[1]


def _cluster_means(
    df: DataFrame, vector: Column, dimension: int, centroids: Sequence[Centroid]
) -> dict[int, Centroid]:
    """Assign rows to their nearest centroid and return each non-empty cluster's mean by index."""
    mean = array(*(avg(vector[index]) for index in range(dimension)))
    assigned_df = df.withColumn("__seed", _nearest_centroid_index(vector, centroids))
    return dict(assigned_df.groupBy("__seed").agg(mean).collect())


def _nearest_centroid_index(vector: Column, centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(vector, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(vector: Column, centroids: Sequence[Centroid]) -> Column:
    return transform(
        _centroids_literal(centroids),
        lambda centroid: _squared_distance(vector, centroid),
    )


def _squared_distance(left: Column, right: Column) -> Column:
    diffs = zip_with(left, right, lambda a, b: a - b)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _centroids_literal(centroids: Sequence[Centroid]) -> Column:
    return array(*(lit(centroid) for centroid in centroids))
