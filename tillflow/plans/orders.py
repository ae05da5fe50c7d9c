"""Order pipeline plans, from the outbox to the silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillflow.feeds.messages import MESSAGE_ID
from tillflow.feeds.orders import (
    deduplicate_lenient_orders,
    parse_order_fields,
    parse_orders,
    to_valid,
)
from tillflow.layers import strict_order_routes
from tillflow.maintenance.publish import publish_orders
from tillflow.monitoring.orders import latest_loaded, number_by_load_order
from tillflow.monitoring.streams import progress_report
from tillflow.operators.columns import conform_to_schema
from tillflow.plans import inputs
from tillflow.plans.inputs import Tables
from tillflow.schemas import TEXT, TYPED_ORDER, build_schema
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch, materialize
from tillflow.sources.tables import Table
from tillflow.sources.topics import FolderTopic
from tillflow.streaming import orders
from tillflow.streaming.bronze import STORED_MESSAGE, start_resend_filter
from tillflow.streaming.routing import read_routes
from tillflow.streaming.runner import NO_DELAY_INTERVAL, DRAIN, stopped_afterwards, wait

BROKER_SETTING = "spark.tillflow.broker"


def orders_publish(
    spark: SparkSession, tables: Tables, topic_name: str = "orders"
) -> DataFrame:
    """Publish the outbox and return the published messages with their six order fields parsed."""
    topic = Scratch(spark).path(topic_name)
    publish_orders(spark, inputs.location(tables, "order_outbox"), topic)
    published_df = conform_to_schema(
        FolderTopic(spark, topic).read(),
        build_schema(topic=TEXT, msg_key=TEXT, msg_value=TEXT),
    )
    return parse_order_fields(published_df)


def orders_raw_ingest(
    spark: SparkSession, tables: Tables, job_id: str = "raw-1"
) -> DataFrame:
    """Ingest all available order messages into a new raw table and return its contents."""
    return _load_raw(spark, inputs.location(tables, "order_topic"), job_id)


def secured_broker_ingest(
    spark: SparkSession, tables: Tables, topic_name: str = "orders"
) -> DataFrame:
    """Ingest the order topic from the broker set in ``spark.tillflow.broker`` and return a per-partition summary.

    The connection uses SASL_SSL with credentials from the secret store. If no broker is configured, the topic
    export in ``tables`` is loaded instead; the ``transport`` column records which source was used.
    """
    broker = spark.conf.get(BROKER_SETTING, None)
    topic = (
        f"kafka+sasl://{broker}/{topic_name}"
        if broker
        else inputs.location(tables, "order_topic")
    )
    return (
        _load_raw(spark, topic, "raw-1")
        .groupBy("topic", "msg_partition")
        .agg(
            lit("SASL_SSL" if broker else "folder").alias("transport"),
            count("*").alias("messages"),
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
        )
    )


def orders_dedup_within_hour(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate order messages so that each key is emitted at most once in any one-hour interval."""
    scratch = Scratch(spark)
    topic = inputs.location(tables, "order_topic")
    wait(
        start_resend_filter(
            spark,
            topic,
            scratch.path("kept"),
            scratch.path("checkpoint"),
            interval=DRAIN,
        )
    )
    return Folder(spark, scratch.path("kept"), STORED_MESSAGE).read()


def orders_latest_50(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the 50 most recently loaded raw messages."""
    return latest_loaded(inputs.read(spark, tables, "orders_raw"), 50)


def orders_parse(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse each raw order into its six string fields, plus numeric values where they can be cast."""
    raw_df = inputs.read(spark, tables, "orders_raw")
    return parse_orders(raw_df.select(*MESSAGE_ID, "load_time", "msg_value")).drop(
        "msg_value"
    )


def orders_silver_valid(
    spark: SparkSession, tables: Tables, job_id: str = "silver-1"
) -> DataFrame:
    """Stream all raw orders through validation and return the valid orders table."""
    scratch = Scratch(spark)
    table = scratch.table("orders_valid")
    wait(
        orders.start_valid_orders(
            spark,
            *_raw_and_master_paths(tables),
            table,
            scratch.path("checkpoints"),
            job_id,
        )
    )
    return Table(spark, table).read()


def orders_silver_invalid(spark: SparkSession, tables: Tables) -> DataFrame:
    """Stream all raw orders through validation and return the invalid orders table."""
    scratch = Scratch(spark)
    table = scratch.table("orders_invalid")
    wait(
        orders.start_invalid_orders(
            spark, *_raw_and_master_paths(tables), table, scratch.path("checkpoints")
        )
    )
    return Table(spark, table).read()


def orders_valid_sorted(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return all valid orders with row numbers, sorted by load time and then by order id."""
    deduplicated_df = deduplicate_lenient_orders(
        inputs.read(spark, tables, "orders_raw")
    )
    valid_df = to_valid(deduplicated_df, inputs.master(spark, tables), "silver-1")
    return number_by_load_order(
        materialize(valid_df.select("load_time", *TYPED_ORDER.names))
    ).orderBy("row_no")


def stream_progress_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the progress of the valid orders stream at two points: ``caught_up`` and ``stopped``."""
    scratch = Scratch(spark)
    locations = (
        *_raw_and_master_paths(tables),
        scratch.table("orders_valid"),
        scratch.path("checkpoints"),
    )
    with stopped_afterwards(
        orders.start_valid_orders(spark, *locations, "silver-1", NO_DELAY_INTERVAL)
    ) as query:
        query.processAllAvailable()
        caught_up_df = progress_report(spark, query).select(
            lit("caught_up").alias("moment"), "*"
        )
    return caught_up_df.union(progress_report(spark, query).select(lit("stopped"), "*"))


def orders_strict_split(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each raw order's routing outcome from the strict split, which drops no rows."""
    scratch = Scratch(spark)
    wait(
        orders.start_strict_orders(
            spark,
            *_raw_and_master_paths(tables),
            scratch.path("orders"),
            scratch.path("checkpoint"),
        )
    )
    routed_df = read_routes(strict_order_routes(spark, scratch.path("orders")))
    return routed_df.select(*MESSAGE_ID, "load_time", "outcome", *TYPED_ORDER.names)


def orders_current_upsert(spark: SparkSession, tables: Tables) -> DataFrame:
    """Upsert orders and return the latest valid version of each, with its first and last message timestamps."""
    scratch = Scratch(spark)
    wait(
        orders.start_current_orders(
            spark,
            *_raw_and_master_paths(tables),
            scratch.path("current"),
            scratch.path("checkpoint"),
        )
    )
    current_df = orders.current_orders(spark, scratch.path("current")).read()
    return current_df.select(*TYPED_ORDER.names, "created_at", "updated_at")


def _raw_and_master_paths(tables: Tables) -> tuple[str, str]:
    return inputs.location(tables, "orders_raw"), inputs.location(
        tables, "product_master"
    )


def _load_raw(spark: SparkSession, topic: str, job_id: str) -> DataFrame:
    scratch = Scratch(spark)
    table = scratch.table("orders_raw")
    wait(
        orders.start_raw_orders(
            spark, topic, table, scratch.path("checkpoints"), job_id
        )
    )
    return Table(spark, table).read()
