"""Sessionisation and cart abandonment analysis of silver events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull

from tillflow.feeds.events import PURCHASE, is_event_type
from tillflow.functions.money import amount_if, cents
from tillflow.functions.times import HOUR, MINUTE, add_seconds, time_bucket
from tillflow.operators.look_ahead import look_ahead

SESSION_GAP_SECONDS = 30 * MINUTE
CART_ABANDONMENT_SECONDS = HOUR


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one partial session per user and 30-minute bucket.

    This is lossless because no gap within a bucket can exceed the session timeout. It also limits skew: even a
    shared account has at most 48 rows per day before the shuffle by user.
    """
    bucket = time_bucket("event_time", SESSION_GAP_SECONDS).alias("slot")
    by_user_bucket = events.filter(isnotnull("event_time")).groupBy("user_id", bucket)
    partial_sessions = by_user_bucket.agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        count("*").alias("total_events"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
        F.sum(cents(amount_if(is_event_type(PURCHASE)))).alias("revenue_cents"),
    )
    return partial_sessions.drop("slot")


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each user's partial or complete sessions that overlap or are at most 30 minutes apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    prev_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "paused", col("session_start") > add_seconds(prev_end, SESSION_GAP_SECONDS)
    )
    numbered = flagged.withColumn("session_no", count_if("paused").over(user_window))
    sessions = numbered.groupBy("user_id", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[
            F.sum(name).alias(name)
            for name in ("total_events", "purchases", "revenue_cents")
        ],
    )
    return sessions.drop("session_no")


def find_abandoned_carts(cart_events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return add-to-cart events where the user did not purchase the product within an hour.

    Events are deduplicated by user, product and time, keeping the maximum amount.
    """
    carts = cart_events.groupBy("user_id", "product_id", "event_time").agg(
        F.max("amount").alias("amount")
    )
    joined = look_ahead(
        carts,
        purchases,
        ["user_id", "product_id"],
        "event_time",
        CART_ABANDONMENT_SECONDS,
    )
    return joined.filter(col("followers") == 0).select(*carts.columns)
