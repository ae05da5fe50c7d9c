"""Streaming jobs that keep running aggregates in the state store and overwrite a gold folder after every batch.

These aggregations have no watermark, so late rows are never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.analytics.payments import method_metrics
from tillflow.analytics.products import product_metrics
from tillflow.analytics.revenue import daily_revenue, quarter_hour_totals, sliding_hours
from tillflow.analytics.users import approximate_user_metrics
from tillflow.feeds.events import parse_events
from tillflow.feeds.messages import to_bronze
from tillflow.layers import event_folder, payment_folder
from tillflow.monitoring.events import reject_alerts
from tillflow.sources.folders import Folder
from tillflow.sources.topics import open_topic
from tillflow.streaming.marks import with_rewrite_check
from tillflow.streaming.runner import (
    DEFAULT_INTERVAL,
    LARGE_STATE_SETTINGS,
    BatchHandler,
    start_stream,
)


def start_daily_revenue(
    spark: SparkSession,
    silver: str,
    target: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Aggregate purchases and revenue per day."""
    events = event_folder(spark, silver)
    table = Folder(spark, target, schemas.DAILY_REVENUE)
    write_batch = with_rewrite_check(events, checkpoint, _make_overwrite_handler(table))
    return start_stream(
        daily_revenue(events.stream(in_parts=True)),
        write_batch,
        checkpoint,
        interval,
        "complete",
    )


def start_product_metrics(
    spark: SparkSession,
    silver: str,
    target: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Aggregate views, carts, purchases and amounts per product."""
    events = event_folder(spark, silver)
    table = Folder(spark, target, schemas.PRODUCT_METRICS)
    write_batch = with_rewrite_check(events, checkpoint, _make_overwrite_handler(table))
    return start_stream(
        product_metrics(events.stream(in_parts=True)),
        write_batch,
        checkpoint,
        interval,
        "complete",
    )


def start_user_metrics(
    spark: SparkSession,
    silver: str,
    target: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Aggregate event counts, approximate session counts and spend per user."""
    events = event_folder(spark, silver)
    table = Folder(spark, target, schemas.USER_METRICS)
    write_batch = with_rewrite_check(events, checkpoint, _make_overwrite_handler(table))
    metrics_df = approximate_user_metrics(events.stream(in_parts=True))
    return start_stream(
        metrics_df, write_batch, checkpoint, interval, "complete", LARGE_STATE_SETTINGS
    )


def start_revenue_windows(
    spark: SparkSession,
    silver: str,
    target: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Aggregate traffic and revenue over one-hour windows that slide every 15 minutes."""
    events = event_folder(spark, silver)
    table = Folder(spark, target, schemas.REVENUE_WINDOWS)
    write_batch = with_rewrite_check(
        events, checkpoint, _make_overwrite_handler(table, sliding_hours)
    )
    return start_stream(
        quarter_hour_totals(events.stream(in_parts=True)),
        write_batch,
        checkpoint,
        interval,
        "complete",
    )


def start_payment_methods(
    spark: SparkSession,
    silver: str,
    target: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Aggregate silver payments into attempts, success rate and amounts per day and payment method."""
    payments = payment_folder(spark, silver)
    table = Folder(spark, target, schemas.PAYMENT_METHOD_METRICS)
    write_batch = with_rewrite_check(
        payments, checkpoint, _make_overwrite_handler(table)
    )
    return start_stream(
        method_metrics(payments.stream(in_parts=True)),
        write_batch,
        checkpoint,
        interval,
        "complete",
    )


def start_reject_alerts(
    spark: SparkSession,
    topic: str,
    target: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of the hours in which too many event messages failed validation."""
    events = parse_events(to_bronze(open_topic(spark, topic).stream(in_parts=True)))
    write_batch = _make_overwrite_handler(Folder(spark, target, schemas.REJECT_ALERTS))
    return start_stream(
        reject_alerts(events), write_batch, checkpoint, interval, "complete"
    )


def _make_overwrite_handler(
    table: Folder, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> BatchHandler:
    # No write id: a replayed batch must be recomputed to commit its state, and the overwrite is idempotent.
    return lambda batch_df, _: table.replace(transform(batch_df))
