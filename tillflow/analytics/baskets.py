"""Market basket analysis of products purchased in the same session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from tillflow.feeds.events import PURCHASE, is_event_type
from tillflow.operators.columns import all_not_null
from tillflow.operators.graphs import connected_components
from tillflow.operators.pairs import repeated_pairs
from tillflow.sources.scratch import materialize

_BASKET_KEY = ["user_id", "session_id"]


def compute_product_pair_lift(events: DataFrame) -> DataFrame:
    """Compute lift (observed / expected co-occurrence) for product pairs that share at least two baskets."""
    basket_items = _get_basket_items(events)
    basket_count = basket_items.select(*_BASKET_KEY).distinct().count()
    lift = (
        col("together").cast("double")
        * basket_count
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return _get_product_pairs(basket_items).withColumn("lift", lift)


def find_bundle_groups(events: DataFrame, min_percent: int = 5) -> DataFrame:
    """Assign each purchased product to its connected component in the co-purchase graph.

    Two products have an edge if they share at least two baskets and their Jaccard index is at least ``min_percent``%.
    """
    basket_items = _get_basket_items(events)
    union_size = col("baskets_a") + col("baskets_b") - col("together")
    similar_pairs = _get_product_pairs(basket_items).filter(
        col("together") * 100 >= union_size * min_percent
    )
    edges = materialize(
        similar_pairs.select(col("product_a").alias("a"), col("product_b").alias("b"))
    )

    singletons = basket_items.select("product_id", col("product_id").alias("group_id"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("product_id"), lit(1).alias("link")
    )
    combined = singletons.union(connected_components(edges)).unionByName(
        endpoints, allowMissingColumns=True
    )
    members = combined.groupBy("product_id").agg(
        F.min("group_id").alias("group_id"), count("link").alias("links")
    )
    members = materialize(members)
    group_sizes = materialize(
        members.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    return members.join(group_sizes, "group_id").select(
        "product_id", "group_id", "group_size", "links"
    )


def _get_basket_items(events: DataFrame) -> DataFrame:
    purchases = events.filter(
        is_event_type(PURCHASE) & all_not_null("session_id", "product_id")
    )
    return materialize(purchases.select(*_BASKET_KEY, "product_id").distinct())


def _get_product_pairs(items: DataFrame) -> DataFrame:
    return repeated_pairs(items, _BASKET_KEY, "product_id").withColumnsRenamed(
        {"a": "product_a", "b": "product_b"}
    )
