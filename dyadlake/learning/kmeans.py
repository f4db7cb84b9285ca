"""Deterministic k-means with MLlib, for data with many duplicate points."""

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyadlake.sources.scratch import materialize

POINTS_PER_PARTITION = 25_000


def fit_clusters(
    points: DataFrame, weight: Column, k: int, tolerance: float
) -> Callable[[DataFrame], DataFrame]:
    """Fit k-means and return a transform that adds the `cluster` nearest to each row's `features`.

    `k` is capped at the number of distinct vectors in `points`. Duplicate vectors are merged into
    one weighted point. MLlib's seeded sampling depends on partitioning, so the points are
    partitioned and sorted by value to make the result reproducible.
    """
    weighted_points = materialize(
        points.groupBy("features").agg(F.sum(weight).alias("weight"))
    )
    n_points = weighted_points.count()
    if n_points < 2:
        return lambda df: df.withColumn("cluster", F.lit(0))

    partitioned = weighted_points.repartition(
        n_points // POINTS_PER_PARTITION + 1, "features"
    )
    k = min(k, n_points)
    # An initialization step may find just one new candidate centroid, and the fit needs k of them.
    model = KMeans(
        k=k,
        initSteps=k - 1,
        maxIter=100,
        tol=tolerance,
        seed=0,
        weightCol="weight",
        predictionCol="cluster",
    ).fit(partitioned.sortWithinPartitions("features"))
    return model.transform
