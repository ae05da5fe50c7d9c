"""Streaming jobs that load event messages into silver and track the records that are filtered out."""

import logging
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds.events import (
    EVENT_KEY,
    EVENT_SCHEMA_V1,
    EventSchema,
    layer,
    parse_events,
    rejection_reason,
)
from tillflow.feeds.messages import SEND_ORDER, to_bronze
from tillflow.functions.times import MICROS, MINUTE, utc_date
from tillflow.layers import (
    EVENT_POINTER,
    Routes,
    repaired_events_folder,
    silver_routes,
    strict_event_routes,
)
from tillflow.operators.columns import cached
from tillflow.operators.dedup import (
    Watermark,
    resolve_dedup_markers,
    with_dedup_markers,
)
from tillflow.schemas import (
    BRONZE,
    DATE,
    INT,
    LONG,
    SILVER_EVENT,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tillflow.sources.folders import Folder
from tillflow.sources.topics import open_topic
from tillflow.streaming.marks import HighWaterMark
from tillflow.streaming.routing import (
    WriteListener,
    append_routes,
    count_outcomes,
    start_deduplicated_stream,
    start_lossless_split,
)
from tillflow.streaming.runner import (
    DEFAULT_INTERVAL,
    LARGE_STATE_SETTINGS,
    SKIP_EMPTY_BATCHES_SETTINGS,
    Batch,
    start_stream,
)

LATENESS_SECONDS = 2 * MINUTE
AUDITED_OUTCOMES = ("late", "duplicate", "silver", "quarantine", "unrouted")

LATE_EVENT = build_schema(
    EVENT_POINTER, batch_date=DATE, cutoff_time=TIMESTAMP, raw_event=TEXT
)
BATCH_AUDIT = build_schema(
    build_schema(
        batch_no=LONG,
        batch_date=DATE,
        msg_partition=INT,
        min_offset=LONG,
        max_offset=LONG,
        input_rows=LONG,
    ),
    **{f"{outcome}_rows": LONG for outcome in AUDITED_OUTCOMES},
)

log = logging.getLogger(__name__)


def log_write(outcome: str, batch: Batch, rows: int) -> None:
    log.info("batch %d put %d rows in %s", batch.number, rows, outcome)


def start_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    quarantine: str,
    checkpoint: str,
    lateness_seconds: int | None = LATENESS_SECONDS,
    interval: str = DEFAULT_INTERVAL,
    schema: EventSchema = EVENT_SCHEMA_V1,
    *,
    on_written: WriteListener = log_write,
) -> StreamingQuery:
    """Parse and deduplicate bronze events, then route them to the silver and quarantine folders.

    Events at least ``lateness_seconds`` behind the maximum event time are dropped, so their keys can be evicted
    from the state store. If it is ``None``, no watermark is applied and keys are retained indefinitely.

    The job can resume from its checkpoint with a newer ``schema``, which applies only to newly written files.
    """
    routes = silver_routes(spark, silver, quarantine, schema)
    routes["silver"].create()
    events = parse_events(Folder(spark, bronze, BRONZE).stream(), schema)
    watermark = (
        None if lateness_seconds is None else Watermark("event_time", lateness_seconds)
    )

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            append_routes(batch_df, count_outcomes(batch_df), routes, batch, on_written)

    metadata_cols = lit(schema.version).alias("schema_version"), layer().alias(
        "outcome"
    )
    routed_df = events.select(
        *SILVER_EVENT.names, *schema.added_fields().names, *SEND_ORDER, *metadata_cols
    )
    return start_deduplicated_stream(
        routed_df, EVENT_KEY, SEND_ORDER, route_batch, checkpoint, interval, watermark
    )


def start_strict_events(
    spark: SparkSession,
    topic: str,
    target: str,
    checkpoint: str,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Route every event to silver, duplicate or quarantine. Quarantined events keep their reason and payload."""
    events = _read_parsed_stream(spark, topic).withColumn("reason", rejection_reason())
    is_invalid = isnotnull("reason")
    flagged_df = events.withColumns(
        {"faulty": is_invalid, "raw_event": when(is_invalid, col("raw_event"))}
    )
    # Repaired events have a null send time, so they sort first and later records with the same key are duplicates.
    stream_df = flagged_df.unionByName(
        repaired_events_folder(spark, target).create().stream(),
        allowMissingColumns=True,
    )
    return start_lossless_split(
        stream_df,
        EVENT_KEY,
        SEND_ORDER,
        strict_event_routes(spark, target),
        checkpoint,
        interval,
    )


def start_audited_silver(
    spark: SparkSession,
    topic: str,
    silver: str,
    quarantine: str,
    audit: str,
    checkpoint: str,
    lateness_seconds: int = LATENESS_SECONDS,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write events to silver and quarantine, and audit message counts by outcome for each batch and partition."""
    routes = silver_routes(spark, silver, quarantine)
    audit_table = Folder(spark, audit, BATCH_AUDIT)
    high_water_mark = HighWaterMark(spark, checkpoint)

    def route_and_audit_batch(marked_df: DataFrame, batch: Batch) -> None:
        is_late = col("event_time") <= _watermark_cutoff(
            high_water_mark.before(batch), lateness_seconds
        )
        outcome = (
            when(is_late, "late")
            .when(~col("first_copy"), "duplicate")
            .otherwise(layer())
        )
        with cached(
            resolve_dedup_markers(marked_df, SEND_ORDER).withColumn("outcome", outcome)
        ) as routed_df:
            # Safe to collect: one row per date and topic partition, regardless of batch size.
            audit_rows = _build_audit_rows(routed_df, batch).toArrow()
            if _update_mark_and_append(
                high_water_mark, routed_df, audit_rows, routes, batch
            ):
                audit_table.append(
                    spark.createDataFrame(audit_rows).coalesce(1), batch.write_id
                )

    # Spark's watermark never advances past the cutoff and is only used to evict old keys from state.
    watermark = Watermark("event_time", lateness_seconds)
    events = with_dedup_markers(
        _read_parsed_stream(spark, topic).drop("raw_event"),
        lit(True),
        EVENT_KEY,
        SEND_ORDER,
        watermark,
    )
    return start_stream(
        events,
        route_and_audit_batch,
        checkpoint,
        interval,
        "update",
        LARGE_STATE_SETTINGS | SKIP_EMPTY_BATCHES_SETTINGS,
    )


def start_late_capture(
    spark: SparkSession,
    topic: str,
    target: str,
    checkpoint: str,
    lateness_seconds: int = LATENESS_SECONDS,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Capture the late events that a watermark would silently drop, including their payloads."""
    routes = {"late": Folder(spark, target, LATE_EVENT)}
    high_water_mark = HighWaterMark(spark, checkpoint)

    def write_late_events(batch_df: DataFrame, batch: Batch) -> None:
        cutoff = _watermark_cutoff(high_water_mark.before(batch), lateness_seconds)
        is_late = col("event_time") <= cutoff
        late_cols = {
            "cutoff_time": cutoff,
            "outcome": when(is_late, "late"),
            "raw_event": when(is_late, col("raw_event")),
        }
        with cached(batch_df.withColumns(late_cols)) as routed_df:
            _update_mark_and_append(
                high_water_mark,
                routed_df,
                routed_df.agg(*_batch_aggregates(routes)).toArrow(),
                routes,
                batch,
            )

    stream_df = _read_parsed_stream(spark, topic).select(
        *EVENT_POINTER.names, "raw_event", _batch_date()
    )
    return start_stream(stream_df, write_late_events, checkpoint, interval)


def _read_parsed_stream(spark: SparkSession, topic: str) -> DataFrame:
    return parse_events(to_bronze(open_topic(spark, topic).stream()).drop("topic"))


def _watermark_cutoff(max_event_micros: int | None, lateness_seconds: int) -> Column:
    """Return the late-event cutoff, truncated to milliseconds to match Spark's watermark precision."""
    if max_event_micros is None:
        return lit(None).cast("timestamp")
    return timestamp_micros(
        lit(max_event_micros // 1000 * 1000 - lateness_seconds * MICROS)
    )


def _batch_aggregates(outcomes: Iterable[str]) -> list[Column]:
    """Return aggregate expressions for the total row count, the count per outcome and the maximum event time."""
    return [
        count("*").alias("input_rows"),
        *[
            count_if(col("outcome") == outcome).alias(f"{outcome}_rows")
            for outcome in outcomes
        ],
        F.max(unix_micros("event_time")).alias("newest_micros"),
    ]


def _update_mark_and_append(
    high_water_mark: HighWaterMark,
    batch_df: DataFrame,
    batch_stats: pa.Table,
    routes: Routes,
    batch: Batch,
) -> bool:
    """Advance the high-water mark and append a cached batch to its routes. Return whether it has any rows, routed or not.

    ``batch_stats`` holds the results of :func:`_batch_aggregates` for the batch, in one or more rows.
    """
    high_water_mark.advance(batch, *batch_stats["newest_micros"].to_pylist())
    counts = {
        outcome: row_count
        for outcome in routes
        if (row_count := sum(batch_stats[f"{outcome}_rows"].to_pylist()))
    }
    append_routes(batch_df, counts, routes, batch, log_write)
    return any(batch_stats["input_rows"].to_pylist())


def _batch_date() -> Column:
    return utc_date("msg_timestamp").alias("batch_date")


def _build_audit_rows(routed_df: DataFrame, batch: Batch) -> DataFrame:
    return routed_df.groupBy(_batch_date(), "msg_partition").agg(
        lit(batch.number).alias("batch_no"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        *_batch_aggregates(AUDITED_OUTCOMES),
    )
