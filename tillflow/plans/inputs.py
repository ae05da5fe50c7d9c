"""Readers for the plans' input tables.

A plan's ``tables`` is either a directory with one ``<name>.parquet`` file or directory per table, or a mapping
from table names to locations, such as ``{"event_history": "lake/silver", "event_topic": "lake/bronze"}``.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillflow import schemas
from tillflow.feeds.events import parse_events
from tillflow.feeds.messages import to_bronze
from tillflow.feeds.orders import deduplicate_strict_orders
from tillflow.feeds.payments import parse_payments
from tillflow.sources.tables import open_dataset
from tillflow.sources.topics import FolderTopic

Tables = str | Mapping[str, str]

TABLES = {
    "event_topic": schemas.MESSAGE,
    "payment_topic": schemas.MESSAGE,
    "order_topic": schemas.MESSAGE,
    "event_history": schemas.SILVER_EVENT,
    "order_outbox": schemas.ORDER_PAYLOAD,
    "orders_raw": schemas.RAW_ORDER,
    "orders_raw_legacy": schemas.LEGACY_RAW_ORDER,
    "product_master": schemas.PRODUCT_MASTER,
}
TOPIC_BY_FEED = {
    "events": "event_topic",
    "payments": "payment_topic",
    "orders": "order_topic",
}


def location(tables: Tables, name: str) -> str:
    if not isinstance(tables, Mapping):
        return f"{str(tables).rstrip('/')}/{name}.parquet"
    if name not in tables:
        raise LookupError(f"this plan reads {name}, but no location was given for it")
    return tables[name]


def read(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    if name in TOPIC_BY_FEED.values():
        return FolderTopic(spark, location(tables, name)).read()
    return open_dataset(spark, location(tables, name), TABLES[name]).read()


def history(spark: SparkSession, tables: Tables) -> DataFrame:
    return read(spark, tables, "event_history")


def master(spark: SparkSession, tables: Tables) -> DataFrame:
    return read(spark, tables, "product_master")


def parsed_events(spark: SparkSession, tables: Tables) -> DataFrame:
    return parse_events(to_bronze(read(spark, tables, "event_topic")))


def parsed_payments(spark: SparkSession, tables: Tables) -> DataFrame:
    return parse_payments(to_bronze(read(spark, tables, "payment_topic")))


def good_orders(spark: SparkSession, tables: Tables) -> DataFrame:
    return deduplicate_strict_orders(
        read(spark, tables, "orders_raw"), master(spark, tables)
    )


def union_feeds(
    spark: SparkSession,
    tables: Tables,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    feeds: Sequence[str] = tuple(TOPIC_BY_FEED),
) -> DataFrame:
    """Apply ``transform`` to each feed's messages and union the results, with the feed name in a ``feed`` column."""
    feed_dfs = [
        transform(read(spark, tables, TOPIC_BY_FEED[feed])).select(
            lit(feed).alias("feed"), "*"
        )
        for feed in feeds
    ]
    return reduce(DataFrame.unionByName, feed_dfs)
