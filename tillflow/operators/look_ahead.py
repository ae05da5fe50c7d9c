"""Look-ahead aggregation over a time window, without the row explosion of an interval join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tillflow.functions.times import MICROS
from tillflow.operators.running import running_min, total, with_preceding_balanced


def look_ahead(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_seconds: int,
    value: Column | None = None,
    skip_ties: bool = False,
) -> DataFrame:
    """For each distinct row of ``df``, aggregate the ``events`` with the same keys in the next ``window_seconds``.

    Both bounds are inclusive, unless ``skip_ties`` excludes the start. Adds ``followers``, the event count, and
    ``picked``, a ``(time, value)`` struct for the earliest event with a non-null ``value``, with ties broken
    by the smallest value. Null keys compare equal.

    A single reverse scan computes the running event count at both bounds of each row's window. The scan is
    range-partitioned, so a hot key is spread over many tasks even if all its rows share one timestamp.
    """
    start = unix_micros(time_col)
    window_micros = window_seconds * MICROS
    bounds = array(start + int(skip_ties), start + window_micros + 1)
    endpoints = df.distinct().select(
        "*", xxhash64(*df.columns).alias("_tie"), explode(bounds).alias("_at")
    )

    value = lit(None).cast("boolean") if value is None else value
    per_timestamp = events.groupBy(*keys, time_col).agg(
        count("*").alias("_count"), F.min(value).alias("value")
    )
    event_points = per_timestamp.select(
        *keys,
        "_count",
        when(
            col("value").isNotNull(), struct(col(time_col).alias("time"), "value")
        ).alias("_pick"),
        start.alias("_at"),
    )

    timeline = endpoints.unionByName(event_points, allowMissingColumns=True).withColumn(
        "_key", struct(*keys)
    )
    # Events have a null tie-breaker, so they sort before endpoints at the same timestamp and count towards them.
    order = [desc("_at"), asc_nulls_first("_tie")]
    scanned = with_preceding_balanced(
        timeline, ["_key"], order, _onward=total("_count"), _next=running_min("_pick")
    )
    in_window = unix_micros("_next.time") <= start + window_micros
    return (
        scanned.filter(col("_count").isNull())
        .groupBy(*df.columns)
        .agg(
            (F.max("_onward") - F.min("_onward")).alias("followers"),
            F.min(when(in_window, col("_next"))).alias("picked"),
        )
    )
