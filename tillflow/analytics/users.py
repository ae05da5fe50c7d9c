"""User-level and cohort-level metrics computed from silver events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    unix_date,
    weekday,
    when,
)

from tillflow.feeds.events import PURCHASE, is_event_type
from tillflow.functions.money import money_sum
from tillflow.operators.ranks import value_ranks
from tillflow.sources.scratch import materialize

# The HLL sketch uses a few bytes per session up to a maximum of 1 kB, where its standard error is 2.3%.
_SESSION_SKETCH_BITS = 11
_MAX_RFM_SCORE = 5


def approximate_user_metrics(events: DataFrame) -> DataFrame:
    """Compute each user's event count, approximate session count and total event amount. Supports streaming."""
    return events.groupBy("user_id").agg(
        count("*").alias("total_events"),
        hll_sketch_estimate(hll_sketch_agg("session_id", _SESSION_SKETCH_BITS)).alias(
            "total_sessions"
        ),
        money_sum("amount").alias("total_spend"),
    )


def exact_user_metrics(events: DataFrame) -> DataFrame:
    """Compute the same metrics as :func:`approximate_user_metrics` with an exact session count. Batch only."""
    return events.groupBy("user_id").agg(
        count("*").alias("total_events"),
        count_distinct("session_id").alias("total_sessions"),
        money_sum("amount").alias("total_spend"),
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week (Monday to Sunday)."""
    week_start = date_sub("event_date", weekday("event_date")).alias("week")
    active_weeks = (
        events.filter(isnotnull("event_date")).select("user_id", week_start).distinct()
    )
    cohorts = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_after = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    activity = cohorts.groupBy("cohort_week", weeks_after).agg(
        count("*").alias("active_users")
    )
    with_size = activity.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return with_size.withColumn("retention", col("active_users") / col("cohort_users"))


def rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value (RFM) from 1 to 5 by percentile rank.

    A score depends on the fraction of buyers ranked strictly lower, so its minimum value serves as a threshold.
    Thresholds are computed from counts per distinct value, which avoids sorting the buyers.
    """
    purchases = events.filter(
        is_event_type(PURCHASE) & isnotnull("event_date")
    ).groupBy("user_id")
    buyers = materialize(
        purchases.agg(
            unix_date(F.max("event_date")).alias("last_day"),
            count("*").alias("purchases"),
            money_sum("amount").alias("spend"),
        )
    )
    buyer_count, reference_day = buyers.agg(count("*"), F.max("last_day")).first()
    measures = buyers.unpivot(
        [], ["last_day", "purchases", "spend"], "measure", "value"
    )
    ranks = value_ranks(measures, ["measure"], "value")
    score_col = (floor(col("below") * _MAX_RFM_SCORE / max(buyer_count, 1)) + 1).alias(
        "score"
    )
    thresholds = (
        ranks.groupBy("measure", score_col).agg(F.min("value").alias("value")).collect()
    )

    def compute_score(measure: str) -> Column:
        candidates = [
            when(col(measure) >= row.value, row.score)
            for row in thresholds
            if row.measure == measure
        ]
        return array_max(array(lit(1), *candidates))

    return buyers.select(
        "user_id",
        (lit(reference_day) - col("last_day")).cast("int").alias("recency_days"),
        "purchases",
        "spend",
        compute_score("last_day").alias("r_score"),
        compute_score("purchases").alias("f_score"),
        compute_score("spend").alias("m_score"),
    )
