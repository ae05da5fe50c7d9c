"""Publish stored rows to a topic as JSON messages."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillflow.feeds.messages import to_records
from tillflow.operators.columns import all_not_null
from tillflow.schemas import EVENT_PAYLOAD, ORDER_PAYLOAD, SILVER_EVENT
from tillflow.sources.tables import open_dataset
from tillflow.sources.topics import open_topic

# The fields of an order message, in serialization order.
ORDER_MEMBERS = ("order_id", "cust_id", "region", "product_id", "amount", "quantity")

log = logging.getLogger(__name__)


def publish_orders(spark: SparkSession, outbox: str, topic: str) -> None:
    """Publish every order record as is, including invalid rows and duplicates, keyed by order id."""
    target = open_topic(spark, topic)
    orders = open_dataset(spark, outbox, ORDER_PAYLOAD).read()
    target.publish(to_records(orders, target.name, ORDER_MEMBERS, key=col("order_id")))


def republish_events(spark: SparkSession, silver: str, topic: str) -> int:
    """Replay deduplicated events to a topic. Returns the number of rows skipped for missing a required field."""
    target = open_topic(spark, topic)
    events = (
        open_dataset(spark, silver, SILVER_EVENT).read().select(*EVENT_PAYLOAD.names)
    )
    is_complete = all_not_null(*EVENT_PAYLOAD.names)
    target.publish(
        to_records(
            events.filter(is_complete).distinct(), target.name, EVENT_PAYLOAD.names
        )
    )
    skipped_count = events.filter(~is_complete).count()
    log.info("withheld %d rows of %s for a missing field", skipped_count, silver)
    return skipped_count
