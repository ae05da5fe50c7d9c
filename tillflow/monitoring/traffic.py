"""Event volume anomaly detection. A stalled producer sends nothing, so payload validation cannot detect it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from tillflow.functions.times import HOUR, time_bucket
from tillflow.sources.scratch import materialize

_HOURS_PER_WEEK = 7 * 24


def hourly_traffic(
    events: DataFrame,
    as_of: datetime | None = None,
    weeks: int = 2,
    factor: float = 3.0,
    min_events: int = 10,
) -> DataFrame:
    """Compare hourly ``events`` with the baseline ``usual``, the mean of the same hour over the previous ``weeks``.

    ``alert`` is ``drop`` or ``surge`` when one value is at least ``min_events`` and more than ``factor`` times
    the other. The report ends at the last full hour before ``as_of``, so a stalled feed shows up as drops.
    Without ``as_of``, it ends at the hour of the last event. An hour is reported only if the feed was active in
    every baseline hour (at least ``min_events`` in the trailing 24 hours) and its count or baseline is nonzero.
    """
    valid = events.filter(isnotnull("event_time"))
    hourly = materialize(
        valid.groupBy(time_bucket("event_time", HOUR).alias("hour")).agg(
            count("*").alias("events")
        )
    )
    cutoff = (
        time_bucket(lit(as_of), HOUR) - 1
        if as_of
        else lit(hourly.agg(F.max("hour")).first()[0])
    )

    hour = col("hour")
    actual = col("events")
    usual = col("usual")
    trailing = hourly.withColumn("end", explode(sequence(hour, hour + 23))).groupBy(
        "end"
    )
    hour_count = F.sum(when(hour == col("end"), actual).otherwise(0))
    active = trailing.agg(
        F.sum(actual).alias("in_day"), hour_count.alias("own")
    ).filter(col("in_day") >= min_events)
    target_hours = array(
        *[col("end") + week * _HOURS_PER_WEEK for week in range(1, weeks + 1)]
    )
    history = active.withColumn("hour", explode(target_hours)).groupBy("hour")
    baseline = history.agg(count("*").alias("weeks"), avg("own").alias("usual")).filter(
        col("weeks") == weeks
    )

    joined = (
        baseline.filter(hour <= cutoff)
        .join(hourly, "hour", "left")
        .fillna(0, "events")
        .filter(actual + usual > 0)
    )
    alert = when(actual > usual * factor, "surge").when(usual > actual * factor, "drop")
    alert = when(greatest(actual, usual) >= min_events, alert)
    return joined.select(
        timestamp_seconds(hour * HOUR).alias("hour_start"),
        actual,
        usual,
        alert.alias("alert"),
    )
