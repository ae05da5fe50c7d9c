"""Offset, throughput and lag metrics for topics. Payloads are never parsed here."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    shiftright,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tillflow.feeds.messages import MESSAGE_ID
from tillflow.functions.times import (
    DAY,
    HOUR,
    MICROS,
    MINUTE,
    parse_load_time,
    seconds_between,
    bucket_start,
)
from tillflow.operators.columns import all_not_null
from tillflow.operators.dedup import first_per_key
from tillflow.operators.running import running_max, total, with_preceding
from tillflow.sources.scratch import materialize

_OFFSET_BLOCK_BITS = 16


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages, per ``feed`` and partition."""
    offset = col("msg_offset")
    prev_offset = col("previous")
    with_prev_offset = with_preceding(
        messages.select("feed", *MESSAGE_ID, "msg_timestamp"),
        keys=["feed", "msg_partition"],
        blocks=[shiftright(offset, _OFFSET_BLOCK_BITS)],
        order=[offset],
        previous=running_max(offset),
    )
    return with_prev_offset.filter(offset - prev_offset > 1).select(
        "feed",
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        col("msg_timestamp").alias("resumed_at"),
    )


def out_of_order_stats(messages: DataFrame) -> DataFrame:
    """Return the count and maximum lateness of out-of-order messages, per ``feed`` and partition.

    A message is out of order if a lower offset has a later timestamp. A replay that stops at the first timestamp
    past its end time misses these messages unless it reads a further ``max_seconds_behind``.
    """
    with_max_timestamp = with_preceding(
        messages.select("feed", *MESSAGE_ID, "msg_timestamp"),
        keys=["feed", "msg_partition"],
        blocks=[shiftright("msg_offset", _OFFSET_BLOCK_BITS)],
        order=["msg_offset"],
        newest=running_max("msg_timestamp"),
    )
    seconds_behind = greatest(seconds_between("msg_timestamp", "newest"), lit(0.0))
    return with_max_timestamp.groupBy("feed", "msg_partition").agg(
        count("*").alias("messages"),
        count_if(seconds_behind > 0).alias("out_of_order"),
        F.max(seconds_behind).alias("max_seconds_behind"),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Return the message count, payload bytes and share of hourly messages per ``feed``, partition and hour."""
    size = coalesce(octet_length("msg_value"), lit(0)).cast("long")
    hourly = messages.groupBy(
        "feed", "msg_partition", bucket_start("msg_timestamp", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("messages"),
        F.sum(size).alias("payload_bytes"),
        F.max(size).alias("max_payload_bytes"),
    )
    hour_total = F.sum("messages").over(Window.partitionBy("feed", "hour_start"))
    return hourly.withColumn("hour_share", col("messages") / hour_total)


def resend_horizon(
    messages: DataFrame,
    keys: Sequence[str],
    ttl_minutes: Sequence[int] = (2, 10, 60, 1440),
) -> DataFrame:
    """Count the re-sent keys that deduplication would miss for each state TTL in ``ttl_minutes``.

    A key is missed if the time between its first and last message is at least the TTL.
    """
    span = seconds_between(F.min("msg_timestamp"), F.max("msg_timestamp")).alias("span")
    key_stats = (
        messages.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(count("*").alias("copies"), span)
    )
    per_ttl = key_stats.filter(col("copies") > 1).withColumn(
        "memory_minutes", explode(lit(list(ttl_minutes)))
    )
    expired = count_if(col("span") >= col("memory_minutes") * MINUTE)
    return per_ttl.groupBy("memory_minutes").agg(
        count("*").alias("resent_keys"), expired.alias("outlasting_keys")
    )


def loader_lag(raw: DataFrame) -> DataFrame:
    """Return message wait times and the remaining backlog per load and partition of a raw table.

    Each message is attributed to its first load. The backlog is a running sum of +1 when a message is sent and -1
    when it is loaded, which avoids joining every load to every message.
    """
    loads = raw.select(
        *MESSAGE_ID,
        "msg_timestamp",
        parse_load_time(col("load_time")).alias("loaded_at")
    )
    messages = first_per_key(
        loads.filter(isnotnull("loaded_at")), MESSAGE_ID, ["loaded_at"]
    )
    lag_micros = unix_micros("loaded_at") - unix_micros("msg_timestamp")
    # Loads start on whole seconds, so sub-second precision in the send time does not affect the backlog.
    loaded = unix_seconds("loaded_at")
    lag = greatest(floor(lag_micros / MICROS), lit(0))
    deltas = messages.select(
        *MESSAGE_ID,
        lag_micros.alias("wait"),
        posexplode(array(loaded - lag, loaded)).alias("is_load", "second")
    )
    is_load = col("is_load") == 1
    per_second = deltas.groupBy("msg_partition", "second").agg(
        F.sum(when(is_load, -1).otherwise(1)).alias("change"),
        count_if(is_load).alias("messages"),
        F.max(when(is_load, col("msg_offset"))).alias("max_offset"),
        (avg(when(is_load, col("wait"))) / MICROS).alias("mean_wait_seconds"),
        (F.max(when(is_load, col("wait"))) / MICROS).alias("max_wait_seconds"),
    )
    day = floor(col("second") / DAY)
    timeline = with_preceding(
        materialize(per_second),
        ["msg_partition"],
        [day],
        ["second"],
        waiting=total("change"),
    )
    return timeline.filter(col("messages") > 0).select(
        timestamp_seconds("second").alias("loaded_at"),
        "msg_partition",
        "messages",
        "max_offset",
        "mean_wait_seconds",
        "max_wait_seconds",
        (col("waiting") + col("change")).alias("backlog"),
    )
