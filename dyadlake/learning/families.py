"""Behavioural clustering: k-means over the players' responses to the previous round."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadlake.functions.game import OUTCOMES
from dyadlake.learning.kmeans import fit_clusters
from dyadlake.sources.scratch import materialize

RESPONSE_COLUMNS = tuple(f"p_{outcome.lower()}" for outcome in OUTCOMES)


def behaviour_clusters(profiles: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Assign each `memory_one_profile` row a `cluster` and its `distance` to the centroid.

    Unobserved response probabilities are imputed as 0.5.
    """
    imputed = materialize(
        profiles.select("run_id", "player", *RESPONSE_COLUMNS).fillna(0.5)
    )
    points = imputed.withColumn("features", array_to_vector(F.array(*RESPONSE_COLUMNS)))
    clustered = points.transform(
        fit_clusters(points, F.lit(1), n_clusters, tolerance=1e-4)
    )

    by_cluster = clustered.groupBy("cluster")
    centroids = by_cluster.agg(*(F.avg(p).alias(f"mean_{p}") for p in RESPONSE_COLUMNS))
    distance = F.sqrt(
        F.expr(" + ".join(f"pow({p} - mean_{p}, 2)" for p in RESPONSE_COLUMNS))
    )
    return clustered.join(F.broadcast(centroids), "cluster").select(
        *imputed.columns, "cluster", distance.alias("distance")
    )
