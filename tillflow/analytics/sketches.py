"""Approximate metrics from sketches, computed in a single pass without shuffling raw events."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    sequence,
    when,
)

# 16 kB per day, for a standard error of 0.6%.
_USER_SKETCH_BITS = 15
# Enough counters to keep each count's error within 0.03% of the total row count.
_MAX_ITEMS_TRACKED = 10_000


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of user ids (``users``) for each event date."""
    by_date = events.filter(isnotnull("event_date")).groupBy("event_date")
    return by_date.agg(
        count("*").alias("total_events"),
        hll_sketch_agg("user_id", _USER_SKETCH_BITS).alias("users"),
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active users for each date that has a sketch."""
    is_same_day = col("age") == 0
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    estimates = exploded.groupBy(date_add("event_date", "age").alias("event_date")).agg(
        F.max(when(is_same_day, col("total_events"))).alias("total_events"),
        _estimate_distinct_users(when(is_same_day, col("users"))).alias("daily_users"),
        _estimate_distinct_users(col("users")).alias("weekly_users"),
    )
    return estimates.filter(isnotnull("total_events"))


def estimate_users_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate distinct ``users`` from ``start`` to ``end``, inclusive."""
    return sketches.filter(col("event_date").between(start, end)).agg(
        _estimate_distinct_users(col("users")).alias("users")
    )


def heavy_hitters(
    events: DataFrame,
    columns: tuple[str, ...] = ("user_id", "product_id"),
    min_support: float = 0.01,
) -> DataFrame:
    """Return values of ``columns`` that occur in at least a ``min_support`` fraction of rows, with estimated counts.

    The reporting threshold is 75% of ``min_support`` to allow for estimation error.
    """
    threshold = 0.75 * min_support
    # Request one more item than can reach the threshold, since the sketch counts null as a value.
    k = int(1 / threshold) + 1

    def approx_top_k(col_name: str) -> Column:
        top_k = call_function(
            "approx_top_k", col(col_name), lit(k), lit(_MAX_ITEMS_TRACKED)
        )
        return top_k.cast(
            "array<struct<key_value string, estimated_rows bigint>>"
        ).alias(col_name)

    summary = events.agg(count("*").alias("rows"), *map(approx_top_k, columns))
    summary = summary.unpivot("rows", list(columns), "key_name", "top")
    candidates = summary.select("rows", "key_name", inline("top")).filter(
        isnotnull("key_value")
    )
    return candidates.filter(col("estimated_rows") >= col("rows") * threshold).drop(
        "rows"
    )


def _estimate_distinct_users(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))
