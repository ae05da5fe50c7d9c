"""Cluster-based recommendations of products a user has not yet interacted with."""

from datetime import date

from pyspark.ml.feature import IDF, CountVectorizer, ElementwiseProduct
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sequence,
)

from tillflow.functions.times import start_of_day
from tillflow.models.clustering import fit_clusters
from tillflow.operators.running import total, with_preceding_balanced
from tillflow.sources.scratch import Scratch, materialize

# Every user needs the top of a ranking, so those rows are broadcast. The few who need more use a shuffle join.
_RANKING_TOP_N = 1000
# Avoids a zero vector, for which cosine distance is undefined, when all of a user's products have an IDF of zero.
_MIN_WEIGHT = 0.01


def recommend_products(
    events: DataFrame, train_before: date, top_k: int = 10, num_clusters: int = 24
) -> DataFrame:
    """Recommend the ``top_k`` best unseen products for every user with events before ``train_before``.

    Users are clustered by their product interactions, and each cluster ranks the whole catalogue by the share
    of its users who interacted with each product. For a user who has seen n products, the best unseen ones are
    within the first n + ``top_k`` of that ranking, so the cost is linear and no candidate is missed.
    """
    training = events.filter(
        isnotnull("product_id") & (col("event_time") < start_of_day(train_before))
    )
    interactions = materialize(training.select("user_id", "product_id").distinct())
    users = _with_user_cluster(interactions, num_clusters)

    user_ranks = users.withColumn(
        "place", explode(sequence(lit(0), col("products") + top_k - 1))
    )
    rankings = _rank_products_per_cluster(interactions, users, num_clusters)
    join_keys = ["taste", "place"]
    is_top = col("place") < _RANKING_TOP_N
    candidates = user_ranks.join(broadcast(rankings.filter(is_top)), join_keys).union(
        user_ranks.filter(~is_top).join(rankings, join_keys)
    )
    unseen = candidates.join(interactions, ["user_id", "product_id"], "left_anti")
    rank = row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return unseen.select(
        "user_id", rank.alias("rank_no"), "product_id", "score"
    ).filter(col("rank_no") <= top_k)


def _with_user_cluster(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Return each user's product count and cluster (``taste``), using cosine k-means on IDF-weighted interactions."""
    catalogue_size = interactions.select("product_id").distinct().count()
    with Scratch(interactions.sparkSession) as scratch:
        users = interactions.groupBy("user_id").agg(
            count("*").alias("products"), collect_list("product_id").alias("ids")
        )
        if not catalogue_size:
            return users.select("user_id", "products", lit(0).alias("taste"))
        users = scratch.keep(users)
        vectorizer = CountVectorizer(
            inputCol="ids", outputCol="met", vocabSize=catalogue_size
        )
        profiles = vectorizer.fit(users).transform(users)
        idf_weights = IDF(inputCol="met").fit(profiles).idf + _MIN_WEIGHT
        profiles = ElementwiseProduct(
            inputCol="met", outputCol="features", scalingVec=idf_weights
        ).transform(profiles)
        model = fit_clusters(
            profiles,
            num_clusters,
            distanceMeasure="cosine",
            initMode="random",
            tol=1e-3,
        )
        assigned = (
            model.transform(profiles)
            if model
            else profiles.withColumn("prediction", lit(0))
        )
        return materialize(
            assigned.select("user_id", "products", col("prediction").alias("taste"))
        )


def _rank_products_per_cluster(
    interactions: DataFrame, users: DataFrame, num_clusters: int
) -> DataFrame:
    """Return every product's ``score`` and zero-based rank (``place``) within each cluster."""
    cluster_sizes = dict(users.groupBy("taste").count().collect())
    users_per_cluster = array(
        *[count_if(col("taste") == cluster) for cluster in range(num_clusters)]
    )
    products = interactions.join(users, "user_id").groupBy("product_id")
    products = products.agg(
        count("*").alias("audience"), users_per_cluster.alias("fans")
    )
    cluster_products = products.select(
        "product_id", "audience", posexplode("fans").alias("taste", "fans")
    )

    # Smooth with one average pseudo-user per cluster, so products unseen in a cluster rank by global popularity.
    smoothed_size = lit(
        [cluster_sizes.get(cluster, 0) + 1 for cluster in range(num_clusters)]
    )[col("taste")]
    score = (
        col("fans") + col("audience") / max(sum(cluster_sizes.values()), 1)
    ) / smoothed_size
    scored = cluster_products.select("taste", "product_id", score.alias("score"))
    rank_order = [desc("score"), "product_id"]
    return materialize(
        with_preceding_balanced(scored, ["taste"], rank_order, place=total(lit(1)))
    )
