"""Session-level purchase propensity model."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, log1p, when

from tillflow.feeds.events import CART, PURCHASE, VIEW, is_event_type
from tillflow.functions.times import start_of_day
from tillflow.models.classifier import predict_held_out
from tillflow.operators.columns import all_not_null
from tillflow.sources.scratch import materialize


def predict_purchase_propensity(events: DataFrame, train_before: date) -> DataFrame:
    """Predict the purchase probability of sessions started on or after ``train_before``, training on earlier ones.

    Features use only view and add-to-cart events, to avoid target leakage from a session's own purchases.
    """
    is_browsing = is_event_type(VIEW) | is_event_type(CART)
    by_session = (
        events.filter(all_not_null("session_id", "event_time"))
        .distinct()
        .groupBy("user_id", "session_id")
    )
    sessions = by_session.agg(
        count_if(is_event_type(VIEW)).alias("views"),
        count_if(is_event_type(CART)).alias("carts"),
        (count_if(is_event_type(PURCHASE)) > 0).alias("purchased"),
        F.min(when(is_browsing, col("event_time"))).alias("begun"),
    )
    sessions = materialize(sessions.filter(isnotnull("begun")))
    has_cart = (col("carts") > 0).cast("int")
    features = [has_cart, log1p("carts"), log1p("views"), log1p("views") * has_cart]
    return predict_held_out(
        sessions, features, "purchased", col("begun") < start_of_day(train_before)
    ).drop("begun")
