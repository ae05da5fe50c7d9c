"""Streaming jobs that track user sessions and abandoned carts from the silver stream.

Late events are never dropped, so earlier results may be retracted. The output tables are partitioned by day and
each micro-batch rewrites only the partitions that it can affect.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillflow.analytics.shoppers import (
    CART_ABANDONMENT_SECONDS,
    SESSION_GAP_SECONDS,
    merge_sessions,
    build_partial_sessions,
    find_abandoned_carts,
)
from tillflow.feeds.events import CART, PURCHASE, is_event_type
from tillflow.functions.money import from_cents
from tillflow.functions.times import MICROS, utc_date
from tillflow.layers import event_folder
from tillflow.operators.columns import cached, all_not_null
from tillflow.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from tillflow.sources.folders import Folder
from tillflow.sources.upsert import collect_partition_dates, with_next_days
from tillflow.streaming.marks import HighWaterMark, with_rewrite_check
from tillflow.streaming.runner import DRAIN, Batch, start_stream

_ACTION = build_schema(user_id=LONG, product_id=TEXT, event_time=TIMESTAMP)
_CART = build_schema(_ACTION, amount=DOUBLE)
UNPURCHASED_CART = build_schema(_CART, abandoned=BOOLEAN, day=DATE)
SESSION = build_schema(
    user_id=LONG,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    total_events=LONG,
    purchases=LONG,
    revenue_cents=DOUBLE,
    end_day=DATE,
)


def start_sessions(
    spark: SparkSession,
    silver: str,
    target: str,
    checkpoint: str,
    interval: str = DRAIN,
) -> StreamingQuery:
    """Start a stream that sessionizes user events with a 30-minute inactivity gap; late events may merge sessions."""
    sessions_table = Folder(spark, target, SESSION, "end_day")
    # A session can span any number of days, so track the earliest session start date in each partition.
    spans_table = Folder(
        spark, f"{target}/_spans/days", build_schema(end_day=TEXT, first_day=TEXT)
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if spans_table.has_write(batch.write_id):
            return
        with cached(build_partial_sessions(batch_df)) as partial_df:

            def upsert_sessions(existing_df: DataFrame) -> DataFrame:
                merged_df = merge_sessions(
                    existing_df.drop("end_day").unionByName(partial_df)
                )
                return merged_df.withColumn("end_day", utc_date("session_end"))

            candidate_dates = collect_partition_dates(
                partial_df,
                session_start=[-SESSION_GAP_SECONDS],
                session_end=[SESSION_GAP_SECONDS],
            )
            if iso_days := {day.isoformat() for day in candidate_dates}:
                spans_df = (
                    _get_session_spans(sessions_table.read())
                    if spans_table.is_bare()
                    else spans_table.read()
                )
                affected_days = iso_days | {
                    end
                    for end, start in spans_df.collect()
                    if any(start <= day <= end for day in iso_days)
                }
                sessions_table.rewrite(upsert_sessions, affected_days, batch.write_id)
                updated_spans_df = spans_df.filter(
                    ~col("end_day").isin(affected_days)
                ).union(_get_session_spans(sessions_table.read(affected_days)))
                spans_table.rewrite(
                    lambda _: updated_spans_df.repartition(1), write_id=batch.write_id
                )

    source = event_folder(spark, silver)
    events_df = source.stream(in_parts=True).select(
        "user_id", "event_time", "event_type", "amount"
    )
    return start_stream(
        events_df,
        with_rewrite_check(source, checkpoint, process_batch),
        checkpoint,
        interval,
    )


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Return all stored sessions, including those still open."""
    sessions_df = Folder(spark, target, SESSION).read()
    return sessions_df.withColumn("revenue", from_cents(col("revenue_cents"))).drop(
        "revenue_cents", "end_day"
    )


def start_abandoned_carts(
    spark: SparkSession,
    silver: str,
    target: str,
    checkpoint: str,
    interval: str = DRAIN,
) -> StreamingQuery:
    """Start a stream that maintains a table of add-to-cart events with no matching purchase within an hour.

    A cart is flagged ``abandoned`` once the event-time high-water mark reaches the end of its one-hour window.
    It is deleted when a matching purchase arrives, however late.
    """
    carts_table = Folder(spark, target, UNPURCHASED_CART, "day")
    purchases_table = Folder(
        spark, f"{checkpoint}/purchases", build_schema(_ACTION, day=DATE), "day"
    )
    high_water_mark = HighWaterMark(spark, checkpoint)
    event_day = utc_date("event_time")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        max_event_micros = high_water_mark.advance(
            batch, batch_df.agg(F.max(unix_micros("event_time"))).first()[0]
        )
        with cached(
            batch_df.filter(is_event_type(CART) | is_event_type(PURCHASE))
        ) as actions_df:
            affected_days = collect_partition_dates(
                actions_df, event_time=[0, -CART_ABANDONMENT_SECONDS]
            )
            affected_days |= _days_with_open_carts(high_water_mark.before(batch))

            def update_carts(existing_df: DataFrame) -> DataFrame:
                carts_df = existing_df.select(*_CART.names).union(
                    actions_df.filter(is_event_type(CART)).select(*_CART.names)
                )
                unpurchased_df = find_abandoned_carts(
                    carts_df, purchases_table.read(with_next_days(affected_days))
                )
                is_expired = (
                    unix_micros("event_time") + CART_ABANDONMENT_SECONDS * MICROS
                    <= max_event_micros
                )
                return unpurchased_df.withColumns(
                    {"abandoned": is_expired, "day": event_day}
                )

            if affected_days:
                purchases_table.append(
                    actions_df.filter(is_event_type(PURCHASE)).withColumn(
                        "day", event_day
                    ),
                    batch.write_id,
                )
                carts_table.rewrite(update_carts, affected_days, batch.write_id)

    events_df = (
        event_folder(spark, silver)
        .stream(in_parts=True)
        .filter(all_not_null("event_time", "product_id"))
    )
    return start_stream(
        events_df.select(*_CART.names, "event_type"),
        process_batch,
        checkpoint,
        interval,
    )


def read_abandoned_carts(spark: SparkSession, target: str) -> DataFrame:
    """Return the stored carts whose one-hour window has expired without a purchase."""
    abandoned_df = Folder(spark, target, UNPURCHASED_CART).read().filter("abandoned")
    return abandoned_df.select(*_CART.names).withColumnRenamed(
        "event_time", "carted_at"
    )


def _get_session_spans(sessions_df: DataFrame) -> DataFrame:
    """Return the earliest session start date for each ``end_day`` partition.

    Dates are cast to strings because PySpark cannot pass dates before the year 1000, which an unset clock reports.
    """
    by_end_day = sessions_df.groupBy(col("end_day").cast("string").alias("end_day"))
    return by_end_day.agg(
        utc_date(F.min("session_start")).cast("string").alias("first_day")
    )


def _days_with_open_carts(max_event_micros: int | None) -> set[date]:
    if max_event_micros is None:
        return set()
    max_event_time = datetime.fromtimestamp(max_event_micros // MICROS, timezone.utc)
    return {
        max_event_time.date(),
        (max_event_time - timedelta(seconds=CART_ABANDONMENT_SECONDS)).date(),
    }
