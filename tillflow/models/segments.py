"""User segmentation by activity and spend."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillflow.feeds.events import PURCHASE, is_event_type
from tillflow.functions.money import amount_if, money_sum
from tillflow.functions.numbers import is_finite
from tillflow.models.clustering import fit_clusters
from tillflow.sources.scratch import materialize

_FEATURE_COLUMNS = ("total_events", "total_sessions", "purchases", "spend")


def segment_users(
    events: DataFrame, num_segments: int = 4, restarts: int = 2
) -> DataFrame:
    """Return each user's activity, spend and k-means ``segment``, fitted on log-transformed, standardised features.

    k-means can converge to a poor local optimum, so the best of ``restarts`` differently seeded runs is used.
    """
    users = events.groupBy("user_id").agg(
        count("*").alias("total_events"),
        count_distinct("session_id").alias("total_sessions"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
        money_sum(amount_if(is_event_type(PURCHASE))).alias("spend"),
    )
    users = materialize(users)
    log_features = [_log_transform(F.col(name)) for name in _FEATURE_COLUMNS]
    moments = users.agg(
        *[array(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_features, moments)
    ]
    points = users.select(array_to_vector(array(*scaled)).alias("features"))
    model = fit_clusters(
        points, num_segments, restarts, initSteps=num_segments - 1, tol=5e-3
    )
    if model is None:
        return users.withColumn("segment", lit(0))

    # Sort the centroids by activity so that segment numbers are comparable across runs.
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = [
        sum((x - c) ** 2 for x, c in zip(scaled, centroid)) for centroid in centroids
    ]
    candidates = [
        struct(dist.alias("distance"), lit(i).alias("segment"))
        for i, dist in enumerate(distances)
    ]
    return users.withColumn("segment", array_min(array(*candidates))["segment"])


def _log_transform(feature: Column) -> Column:
    return when(is_finite(feature) & (feature > 0), log1p(feature)).otherwise(0.0)
