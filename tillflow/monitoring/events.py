"""Data quality and latency reports for the event feed. All take parsed event messages, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sha2,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tillflow.feeds.events import (
    PURCHASE,
    deduplicate_events,
    is_event_type,
    rejection_reason,
    is_valid_event,
)
from tillflow.feeds.messages import MESSAGE_ID, SEND_ORDER
from tillflow.functions.times import (
    HOUR,
    MICROS,
    MINUTE,
    seconds_between,
    bucket_start,
    utc_date,
)
from tillflow.operators.columns import cached
from tillflow.operators.running import running_max, with_preceding_balanced
from tillflow.schemas import EVENT_PAYLOAD

_SAMPLE_SHARDS = 1024
# Bounds the rank error of each approximate quantile to 0.05%.
_QUANTILE_ACCURACY = 2000


def reject_alerts(
    events: DataFrame, min_messages: int = 5, max_rate: float = 0.25
) -> DataFrame:
    """Return the send-time hours with at least ``min_messages`` messages and a rejection rate above ``max_rate``."""
    by_hour = events.groupBy(bucket_start("msg_timestamp", HOUR).alias("hour_start"))
    counts = by_hour.agg(
        count("*").alias("messages"), count(rejection_reason()).alias("rejected")
    )
    rates = counts.withColumn("reject_rate", col("rejected") / col("messages"))
    return rates.filter(
        (col("messages") >= min_messages) & (col("reject_rate") > max_rate)
    )


def sample_rejected_events(events: DataFrame, sample_size: int = 20) -> DataFrame:
    """Return a deterministic sample per rejection reason: the messages whose ids have the smallest SHA-256 hashes."""
    digest = sha2(concat_ws(":", *MESSAGE_ID), 256)
    rejected = events.select(
        rejection_reason().alias("reason"), *MESSAGE_ID, "raw_event"
    ).filter(isnotnull("reason"))
    rejected = rejected.withColumns(
        {"digest": digest, "shard": pmod(F.hash(*MESSAGE_ID), lit(_SAMPLE_SHARDS))}
    )

    def sample_per_group(
        df: DataFrame, partition_cols: Sequence[str], weight: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("digest")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = df.withColumns(
            {
                "reason_rows": F.sum(weight).over(full_window),
                "place": row_number().over(window),
            }
        )
        return ranked.filter(col("place") <= sample_size)

    # Count and sample per shard first, so a frequent reason cannot skew one task and payloads are parsed only once.
    shard_samples = sample_per_group(rejected, ["reason", "shard"], lit(1))
    sample = sample_per_group(
        shard_samples, ["reason"], when(col("place") == 1, col("reason_rows"))
    )
    return sample.select("reason", *MESSAGE_ID, "raw_event", "reason_rows")


def id_conflicts(events: DataFrame) -> DataFrame:
    """Return event ids whose duplicates have conflicting payloads, with the fields that differ."""
    fields = [name for name in EVENT_PAYLOAD.names if name != "event_id"]
    versions = events.filter(isnotnull("event_id")).groupBy("event_id", *fields).count()

    def has_conflict(field: str) -> Column:
        return (F.min(field) != F.max(field)) | count(field).between(1, count("*") - 1)

    id_stats = versions.groupBy("event_id").agg(
        F.sum("count").alias("messages"),
        count("*").alias("versions"),
        concat_ws(",", *[when(has_conflict(field), field) for field in fields]).alias(
            "differing_fields"
        ),
    )
    return id_stats.filter(col("versions") > 1)


def delay_quantiles(events: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate quantiles of event-to-send delay in seconds, per send date."""
    delay = seconds_between("event_time", "msg_timestamp")
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(delay, list(percentiles.values()), _QUANTILE_ACCURACY)
    by_date = events.filter(isnotnull("event_time")).groupBy(
        utc_date("msg_timestamp").alias("sent_date")
    )
    return by_date.agg(
        count("*").alias("messages"),
        F.min(delay).alias("min_delay"),
        *[quantiles[index].alias(name) for index, name in enumerate(percentiles)],
        F.max(delay).alias("max_delay"),
    )


def lateness_losses(
    events: DataFrame, thresholds_minutes: Sequence[int] = (1, 2, 10, 60, 1440)
) -> DataFrame:
    """Report worst-case data loss per lateness threshold, assuming the watermark advances after every message."""
    event_cols = unix_micros("event_time").alias("time"), is_event_type(PURCHASE).alias(
        "bought"
    )
    with cached(
        events.filter(isnotnull("event_time")).select(*SEND_ORDER, *event_cols)
    ) as timestamped:
        messages = with_preceding_balanced(
            timestamped, [], SEND_ORDER, newest=running_max("time")
        )

    def aggregate_losses(minutes: int) -> Column:
        is_late = col("newest") - col("time") >= minutes * MINUTE * MICROS
        return struct(
            lit(minutes).alias("allowance_minutes"),
            count("*").alias("timed_messages"),
            count_if(is_late).alias("lost_messages"),
            count_if(is_late & col("bought")).alias("lost_purchases"),
            try_divide(count_if(is_late), count("*")).alias("lost_share"),
        )

    return messages.agg(
        array(*map(aggregate_losses, thresholds_minutes)).alias("report")
    ).select(inline("report"))


def day_completeness(events: DataFrame) -> DataFrame:
    """Count silver events by event date and days until first sent, with each date's cumulative completeness.

    Use this to decide when a date can be closed: compacted, backfilled for the last time, or reported as final.
    """
    valid_events = deduplicate_events(events.filter(isnotnull("event_time"))).filter(
        is_valid_event()
    )
    days_after = datediff(utc_date("msg_timestamp"), "event_date").alias("days_after")
    arrival_counts = valid_events.groupBy("event_date", days_after).agg(
        count("*").alias("events")
    )
    date_window = Window.partitionBy("event_date")
    running_total = F.sum("events").over(date_window.orderBy("days_after"))
    return arrival_counts.withColumn(
        "complete_share", running_total / F.sum("events").over(date_window)
    )
