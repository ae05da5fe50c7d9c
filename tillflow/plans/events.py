"""Plans for the event feed, from topic ingestion through to gold and republishing."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.feeds.messages import MESSAGE_ID
from tillflow.layers import silver_routes, strict_event_routes
from tillflow.maintenance.publish import republish_events
from tillflow.operators.columns import conform_to_schema
from tillflow.operators.payloads import with_json_fields
from tillflow.plans import inputs
from tillflow.plans.inputs import Tables
from tillflow.schemas import (
    BRONZE,
    DAILY_REVENUE,
    EVENT_PAYLOAD,
    LONG,
    PARSED_EVENT,
    TEXT,
    build_schema,
)
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch
from tillflow.sources.topics import FolderTopic
from tillflow.streaming.bronze import TAILED_MESSAGE, start_bronze, start_tail
from tillflow.streaming.events import start_silver, start_strict_events
from tillflow.streaming.flows import run_event_flow
from tillflow.streaming.routing import read_routes
from tillflow.streaming.runner import DRAIN, wait

TAIL_START = datetime(2025, 3, 9, tzinfo=timezone.utc)


def events_parse(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse every event message into typed columns. Unparseable values become null."""
    return inputs.parsed_events(spark, tables).select(*MESSAGE_ID, *PARSED_EVENT.names)


def events_bronze_ingest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Ingest the entire event topic into bronze and return the bronze rows."""
    scratch = Scratch(spark)
    topic = inputs.location(tables, "event_topic")
    wait(
        start_bronze(
            spark, topic, scratch.path("bronze"), scratch.path("checkpoint"), DRAIN
        )
    )
    return Folder(spark, scratch.path("bronze"), BRONZE).read()


def events_silver_and_quarantine(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run the bronze and silver jobs and return the silver and quarantined rows, labeled by ``layer``."""
    scratch = Scratch(spark)
    bronze, silver, quarantine = map(scratch.path, ("bronze", "silver", "quarantine"))
    wait(
        start_bronze(
            spark,
            inputs.location(tables, "event_topic"),
            bronze,
            scratch.path("checkpoints/bronze"),
            DRAIN,
        )
    )
    wait(
        start_silver(
            spark,
            bronze,
            silver,
            quarantine,
            scratch.path("checkpoints/silver"),
            interval=DRAIN,
        )
    )
    routed_df = read_routes(silver_routes(spark, silver, quarantine)).withColumnRenamed(
        "outcome", "layer"
    )
    return conform_to_schema(
        routed_df, build_schema(build_schema(layer=TEXT), PARSED_EVENT)
    )


def events_strict_split(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run the strict (lossless) split and return the routing outcome of every event message."""
    scratch = Scratch(spark)
    topic = inputs.location(tables, "event_topic")
    wait(
        start_strict_events(
            spark, topic, scratch.path("events"), scratch.path("checkpoint"), DRAIN
        )
    )
    routed_df = read_routes(strict_event_routes(spark, scratch.path("events")))
    return routed_df.select(
        *MESSAGE_ID, "event_id", "event_time", "outcome", "reason", "raw_event"
    )


def events_topic_to_gold(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run the event pipeline end to end, restart it from its checkpoints and return gold daily revenue."""
    lake_path = Scratch(spark).path("lake")
    for _ in range(2):
        run_event_flow(spark, inputs.location(tables, "event_topic"), lake_path, DRAIN)
    return Folder(spark, f"{lake_path}/gold/daily_revenue", DAILY_REVENUE).read()


def events_tail_from_latest(
    spark: SparkSession, tables: Tables, started_at: datetime = TAIL_START
) -> DataFrame:
    """Return the event messages read by a consumer starting from the latest offsets as of ``started_at``."""
    scratch = Scratch(spark)
    topic = inputs.location(tables, "event_topic")
    wait(
        start_tail(
            spark,
            topic,
            scratch.path("checkpoint"),
            scratch.path("tail"),
            started_at,
            DRAIN,
        )
    )
    return Folder(spark, scratch.path("tail"), TAILED_MESSAGE).read()


def events_republish(spark: SparkSession, tables: Tables) -> DataFrame:
    """Replay the event history to a topic and return each published payload with its parsed JSON fields."""
    topic = Scratch(spark).path("events-replay")
    republish_events(spark, inputs.location(tables, "event_history"), topic)
    payloads_df = (
        FolderTopic(spark, topic).read().select(col("msg_value").cast("string"))
    )
    return with_json_fields(
        payloads_df,
        "msg_value",
        build_schema(EVENT_PAYLOAD, user_id=LONG, session_id=LONG),
    ).drop("readable")
