"""Weighted k-means for datasets with many duplicate points."""

from typing import Any

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillflow.sources.scratch import Scratch

# MLlib requires an iteration limit. This one is high enough that only the convergence tolerance stops a fit.
_UNBOUNDED_MAX_ITER = 2**31 - 1


def fit_clusters(
    points: DataFrame, num_clusters: int, restarts: int = 1, **options: Any
) -> KMeansModel | None:
    """Return the lowest-cost of ``restarts`` k-means fits on ``features``, or None for fewer than two clusters.

    Duplicate vectors are aggregated into one weighted row, and k is capped at the number of distinct vectors.
    This reduces work and avoids an MLlib failure when it samples fewer than k distinct initial centroids.
    """
    with Scratch(points.sparkSession) as scratch:
        weighted = scratch.keep(
            points.groupBy("features").agg(count("*").alias("weight"))
        )
        num_clusters = min(num_clusters, weighted.count())
        if num_clusters < 2:
            return None
        k_means = KMeans(
            k=num_clusters, weightCol="weight", maxIter=_UNBOUNDED_MAX_ITER, **options
        )
        models = [k_means.setSeed(seed).fit(weighted) for seed in range(restarts)]
        return min(models, key=lambda model: model.summary.trainingCost)
