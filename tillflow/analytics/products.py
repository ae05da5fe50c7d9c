"""Product metrics from silver events. Product ids are compared as stored, without normalisation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    nullif,
    posexplode,
    row_number,
    struct,
    when,
)

from tillflow.feeds.events import CART, PURCHASE, VIEW, is_event_type
from tillflow.functions.money import money_sum
from tillflow.operators.columns import all_not_null
from tillflow.operators.graphs import page_rank
from tillflow.operators.running import running_max, with_preceding_balanced
from tillflow.sources.scratch import materialize

_FUNNEL_KEY = ["user_id", "session_id", "product_id"]
_FUNNEL_STEPS = ("viewed", "carted", "purchased")


def product_metrics(events: DataFrame) -> DataFrame:
    """Count events by type per product. ``revenue`` sums amounts across all events, including views and carts."""
    return events.groupBy("product_id").agg(
        count("*").alias("total_events"),
        count_if(is_event_type(VIEW)).alias("views"),
        count_if(is_event_type(CART)).alias("carts"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
        money_sum("amount").alias("revenue"),
    )


def top_products(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue for each day, breaking ties by ascending product id."""
    purchases = events.filter(
        is_event_type(PURCHASE) & all_not_null("event_date", "product_id")
    )
    sales = purchases.groupBy("event_date", "product_id").agg(
        count("*").alias("purchases"), money_sum("amount").alias("revenue")
    )
    rank = row_number().over(
        Window.partitionBy("event_date").orderBy(desc("revenue"), "product_id")
    )
    ranked = sales.select(
        "event_date", rank.alias("rank_no"), "product_id", "purchases", "revenue"
    )
    return ranked.filter(col("rank_no") <= top_n)


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per product through the view -> cart -> purchase funnel. Equal timestamps count as in order."""

    def event_time_if(event_type: str) -> Column:
        return when(is_event_type(event_type), col("event_time"))

    def is_in_sequence(cart_time_col: str) -> Column:
        return col(cart_time_col).between(col("first_view"), col("last_purchase"))

    valid_events = events.filter(all_not_null("session_id", "product_id", "event_time"))
    step_times = valid_events.groupBy(*_FUNNEL_KEY).agg(
        F.min(event_time_if(VIEW)).alias("first_view"),
        F.min(event_time_if(CART)).alias("first_cart"),
        F.max(event_time_if(CART)).alias("last_cart"),
        F.max(event_time_if(PURCHASE)).alias("last_purchase"),
    )
    # These four timestamps determine the outcome unless the first cart precedes the first view and the last cart
    # follows the last purchase. Keep only those rare cases at session grain to check their other cart events.
    is_ambiguous = expr("first_cart < first_view AND last_cart > last_purchase")
    ambiguous_key = when(
        is_ambiguous, struct("user_id", "session_id", "first_view", "last_purchase")
    ).alias("unsettled")
    counts = (
        step_times.filter(isnotnull("first_view"))
        .groupBy("product_id", ambiguous_key)
        .agg(
            count("*").alias("viewed"),
            count_if(col("last_cart") >= col("first_view")).alias("carted"),
            count_if(is_in_sequence("first_cart") | is_in_sequence("last_cart")).alias(
                "purchased"
            ),
        )
    )
    counts = materialize(counts)

    ambiguous = counts.filter(isnotnull("unsettled")).select(
        "product_id", "unsettled", "unsettled.*"
    )
    carts = (
        valid_events.filter(is_event_type(CART))
        .join(ambiguous, _FUNNEL_KEY)
        .filter(is_in_sequence("event_time"))
    )
    extra_conversions = carts.groupBy("product_id").agg(
        count_distinct("unsettled").alias("purchased")
    )

    by_product = counts.unionByName(
        extra_conversions, allowMissingColumns=True
    ).groupBy("product_id")
    funnel = by_product.agg(*[F.sum(step).alias(step) for step in _FUNNEL_STEPS])
    return funnel.withColumn("conversion", col("purchased") / col("viewed"))


def compute_product_pagerank(events: DataFrame) -> DataFrame:
    """Compute each viewed product's inbound and outbound transition counts and PageRank in the page-view graph."""
    views = events.filter(
        is_event_type(VIEW) & all_not_null("session_id", "event_time", "product_id")
    )
    transitions = with_preceding_balanced(
        views.select(*_FUNNEL_KEY, "event_time").distinct(),
        keys=["user_id", "session_id"],
        order=["event_time", "product_id"],
        previous=running_max(struct("event_time", "product_id")),
    )
    source = nullif("previous.product_id", "product_id").alias("source")
    target = col("product_id").alias("target")
    transitions = materialize(
        transitions.groupBy(source, target).agg(count(source).alias("moves"))
    )

    endpoints = transitions.select(
        "moves", posexplode(array("target", "source")).alias("outgoing", "node")
    ).dropna()
    nodes = endpoints.groupBy("node").agg(
        F.sum(col("moves") * (1 - col("outgoing"))).alias("in_moves"),
        F.sum(col("moves") * col("outgoing")).alias("out_moves"),
    )
    nodes = materialize(nodes.withColumn("dead_end", col("out_moves") == 0))
    edges = transitions.join(nodes, col("source") == col("node"))
    scores = page_rank(
        nodes,
        edges.select(
            "source", "target", (col("moves") / col("out_moves")).alias("share")
        ),
    )
    return nodes.join(scores, "node").select(
        col("node").alias("product_id"), "in_moves", "out_moves", "score"
    )
