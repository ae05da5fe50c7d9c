"""Streaming jobs that ingest raw messages from a topic."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds.messages import MESSAGE_ID, extract_user_id, to_bronze
from tillflow.functions.times import HOUR, MICROS
from tillflow.operators.dedup import first_per_key
from tillflow.operators.throttle import throttle
from tillflow.schemas import (
    BINARY,
    BRONZE,
    INT,
    LONG,
    MESSAGE_POSITION,
    TEXT,
    build_schema,
)
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch
from tillflow.sources.topics import open_topic
from tillflow.streaming.runner import (
    NO_DELAY_INTERVAL,
    DEFAULT_INTERVAL,
    DRAIN,
    Batch,
    on_whole_batch,
    start_stream,
    start_writer,
)

PREVIEW_ROWS = 20
TAILED_MESSAGE = build_schema(msg_partition=INT, msg_offset=LONG, message=TEXT)
STORED_MESSAGE = build_schema(MESSAGE_POSITION, msg_key=TEXT, msg_value=TEXT)

log = logging.getLogger(__name__)


def start_bronze(
    spark: SparkSession,
    topic: str,
    target: str,
    checkpoint: str,
    interval: str = NO_DELAY_INTERVAL,
) -> StreamingQuery:
    """Ingest raw messages into a bronze directory from the earliest offsets, logging a preview of each batch.

    A backlog is split into multiple batches only when draining. Otherwise a silver job is likely to be running
    concurrently and would treat rows from later batches as late data.
    """
    bronze = Folder(spark, target, BRONZE).create()

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        preview = extract_user_id(batch_df).take(PREVIEW_ROWS)
        if preview:
            lines = (
                f"  user {m.user_id_text} at partition {m.msg_partition}, offset {m.msg_offset}"
                for m in preview
            )
            log.info(
                "batch %d for %s begins with\n%s",
                batch.number,
                target,
                "\n".join(lines),
            )
            bronze.append(batch_df, batch.write_id)

    stream_df = open_topic(spark, topic).stream(in_parts=interval == DRAIN)
    return start_stream(to_bronze(stream_df), write_batch, checkpoint, interval)


def start_tail(
    spark: SparkSession,
    topic: str,
    checkpoint: str,
    target: str | None = None,
    as_of: datetime | None = None,
    interval: str = NO_DELAY_INTERVAL,
) -> StreamingQuery:
    """Tail a topic from its end offsets, skipping the backlog. Write to ``target``, or to the console if it is None."""
    stream_df = open_topic(spark, topic).stream_from_end(checkpoint, as_of)
    writer = stream_df.select(
        *MESSAGE_ID, col("msg_value").cast("string").alias("message")
    ).writeStream
    if target is None:
        return start_writer(
            writer.format("console").option("truncate", False), checkpoint, interval
        )
    return start_writer(
        writer.format("parquet").option("path", target), checkpoint, interval
    )


def start_resend_filter(
    spark: SparkSession,
    topic: str,
    target: str,
    checkpoint: str,
    memory_seconds: int = HOUR,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Copy a topic to a directory, deduplicating by key within ``memory_seconds`` of the key's last kept message.

    Dropped messages do not extend the TTL, messages with a null key are always kept, and a key's state is evicted
    once its TTL expires. ``dropDuplicatesWithinWatermark`` would make the result depend on batch boundaries.
    """
    ttl_micros = memory_seconds * MICROS
    sink = Folder(spark, target, STORED_MESSAGE)
    state = Folder(
        spark,
        f"{checkpoint}/waiting_keys",
        build_schema(waiting_key=BINARY, until=LONG),
    )

    @on_whole_batch
    def dedup_batch(batch_df: DataFrame, batch: Batch) -> None:
        if state.has_write(batch.write_id):
            return
        max_ts = batch_df.agg(F.max("at")).first()[0]
        with Scratch(spark) as scratch:
            is_duplicate = (col("key") == col("waiting_key")) & (
                col("at") < col("until")
            )
            eligible_df = batch_df.filter(isnotnull("key")).join(
                state.read(), is_duplicate, "left_anti"
            )
            unique_df = scratch.keep(
                first_per_key(eligible_df, ["key", "at"], MESSAGE_ID)
            )
            accepted_df = scratch.keep(
                throttle(unique_df.select("key", "at"), ttl_micros, scratch)
            )

            output_df = unique_df.join(
                accepted_df, ["key", "at"], "left_semi"
            ).unionByName(batch_df.filter(isnull("key")))
            sink.append(output_df.withColumnRenamed("key", "msg_key"), batch.write_id)
            expiry_df = accepted_df.select(
                col("key").alias("waiting_key"), (col("at") + ttl_micros).alias("until")
            )
            state.rewrite(
                lambda df: df.unionByName(expiry_df).filter(col("until") > max_ts),
                write_id=batch.write_id,
            )

    stream_df = (
        open_topic(spark, topic)
        .stream()
        .drop("topic")
        .withColumnRenamed("msg_key", "key")
    )
    return start_stream(
        stream_df.withColumn("at", unix_micros("msg_timestamp")),
        dedup_batch,
        checkpoint,
        interval,
    )
