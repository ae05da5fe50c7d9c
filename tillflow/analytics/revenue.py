"""Revenue time series from silver events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from tillflow.feeds.events import PURCHASE, is_event_type
from tillflow.functions.money import amount_if, cents, from_cents, money_sum
from tillflow.functions.times import HOUR, MINUTE, add_seconds, bucket_start
from tillflow.operators.dedup import first_per_key

_QUARTER_HOUR = 15 * MINUTE


def daily_revenue(events: DataFrame) -> DataFrame:
    """Aggregate purchase count and revenue by event date."""
    purchases_by_date = events.filter(is_event_type(PURCHASE)).groupBy("event_date")
    return purchases_by_date.agg(
        count("*").alias("orders"), money_sum("amount").alias("revenue")
    )


def revenue_trend(events: DataFrame) -> DataFrame:
    """Compute zero-filled daily revenue with a running total, 7-day moving average and week-over-week ratio."""
    # An unpartitioned window is safe here: its input is one row per day regardless of event volume.
    date_window = Window.orderBy("event_date")
    daily_totals = daily_revenue(events.filter(isnotnull("event_date")))
    days_to_next = datediff(lead("event_date").over(date_window), "event_date")
    gaps = daily_totals.withColumn("gap", coalesce(days_to_next, lit(1)))
    gap_filled = gaps.withColumn(
        "step", explode(sequence(lit(0), col("gap") - 1))
    ).select(
        date_add("event_date", "step").alias("event_date"),
        when(col("step") == 0, col("revenue")).otherwise(0.0).alias("revenue"),
    )
    revenue_cents = cents(col("revenue"))
    return gap_filled.withColumns(
        {
            "running_revenue": F.sum(revenue_cents).over(date_window) / 100,
            "average_7d": avg(revenue_cents).over(date_window.rowsBetween(-6, 0)) / 100,
            "week_ratio": try_divide("revenue", lag("revenue", 7).over(date_window)),
        }
    )


def compute_duplicate_revenue(events: DataFrame) -> DataFrame:
    """Compute the purchases and revenue that :func:`daily_revenue` overcounts per date due to duplicate event ids.

    Duplicates come from retries and replayed batches. The earliest purchase row for each id is treated as the
    original, with null timestamps sorted last.
    """
    purchases = events.filter(is_event_type(PURCHASE)).select(
        "event_id", "event_time", "event_date", "amount"
    )
    sort_cols = ["untimed", "event_time", "event_date", "amount"]
    deduplicated = first_per_key(
        purchases.withColumn("untimed", isnull("event_time")), ["event_id"], sort_cols
    )
    signed_amounts = purchases.select("event_date", "amount", lit(1).alias("sign"))
    signed_amounts = signed_amounts.union(
        deduplicated.select("event_date", "amount", lit(-1))
    )
    return signed_amounts.groupBy("event_date").agg(
        count_if(col("sign") > 0).alias("orders"),
        F.sum("sign").alias("excess_orders"),
        money_sum(amount_if(col("sign") > 0)).alias("revenue"),
        money_sum(col("amount") * col("sign")).alias("excess_revenue"),
    )


def quarter_hour_totals(events: DataFrame) -> DataFrame:
    """Aggregate event count, purchase count and revenue in cents into 15-minute buckets."""
    by_bucket = events.filter(isnotnull("event_time")).groupBy(
        bucket_start("event_time", _QUARTER_HOUR).alias("quarter")
    )
    return by_bucket.agg(
        count("*").alias("total_events"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
        F.sum(cents(amount_if(is_event_type(PURCHASE)))).alias("revenue_cents"),
    )


def sliding_hours(quarters: DataFrame) -> DataFrame:
    """Aggregate 15-minute totals into one-hour windows that slide every 15 minutes.

    Using pre-aggregated buckets avoids duplicating each event into four windows.
    """
    window_starts = array(
        *[add_seconds("quarter", -offset) for offset in range(0, HOUR, _QUARTER_HOUR)]
    )
    windows = quarters.withColumn("window_start", explode(window_starts))
    return windows.groupBy(
        "window_start", add_seconds("window_start", HOUR).alias("window_end")
    ).agg(
        F.sum("total_events").alias("total_events"),
        F.sum("purchases").alias("purchases"),
        from_cents(F.sum("revenue_cents")).alias("revenue"),
    )
