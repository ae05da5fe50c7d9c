"""Data quality and health reports for the event, payment and order feeds."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillflow.feeds.events import EVENT_KEY
from tillflow.feeds.messages import extract_user_id, to_bronze
from tillflow.feeds.payments import PAYMENT_KEY
from tillflow.monitoring import events, orders, payloads, payments, topics, traffic
from tillflow.plans import inputs
from tillflow.plans.inputs import Tables
from tillflow.schemas import REJECT_ALERTS
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch
from tillflow.streaming.gold import start_reject_alerts
from tillflow.streaming.runner import DRAIN, wait


def messages_peek_user(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract the user id from each event and payment message, to trace a user to partitions and offsets."""
    return inputs.union_feeds(
        spark,
        tables,
        lambda messages: extract_user_id(to_bronze(messages)),
        ("events", "payments"),
    )


def payload_schema_drift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the fields and JSON types observed in each feed, with first-seen and last-seen timestamps."""
    return payloads.schema_drift(inputs.union_feeds(spark, tables, to_bronze))


def topic_offset_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the missing offset ranges that ingestion skips as data loss."""
    return topics.offset_gaps(inputs.union_feeds(spark, tables))


def topic_partition_load(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report hourly throughput and skew for each topic partition."""
    return topics.partition_load(inputs.union_feeds(spark, tables))


def event_contract_violations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the messages in which each required event field is missing or has the wrong type."""
    return payloads.contract_violations(
        to_bronze(inputs.read(spark, tables, "event_topic"))
    )


def event_id_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find event ids with conflicting versions, which deduplication either masks or keeps as duplicates."""
    return events.id_conflicts(inputs.parsed_events(spark, tables))


def event_delay_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate daily quantiles of the delay between event time and message timestamp."""
    return events.delay_quantiles(inputs.parsed_events(spark, tables))


def lateness_allowance_loss(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the events and purchases that each candidate watermark delay would drop in the worst case."""
    return events.lateness_losses(inputs.parsed_events(spark, tables))


def quarantine_review_sample(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return a deterministic sample of up to 20 rejected events per reason."""
    return events.sample_rejected_events(inputs.parsed_events(spark, tables))


def reject_rate_alerts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the hours in which more than 25% of event messages failed validation."""
    scratch = Scratch(spark)
    topic = inputs.location(tables, "event_topic")
    wait(
        start_reject_alerts(
            spark, topic, scratch.path("alerts"), scratch.path("checkpoint"), DRAIN
        )
    )
    return Folder(spark, scratch.path("alerts"), REJECT_ALERTS).read()


def orders_feed_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile each outbox column for nulls, empty strings, distinct values and duplicates."""
    return orders.text_profile(inputs.read(spark, tables, "order_outbox"))


def orders_defect_reasons(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each outbox record with all of its validation errors."""
    return orders.defect_reasons(
        inputs.read(spark, tables, "order_outbox"), inputs.master(spark, tables)
    )


def orders_defect_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count validation errors in the raw orders by day and reason."""
    return orders.daily_defects(
        inputs.read(spark, tables, "orders_raw"), inputs.master(spark, tables)
    )


def orders_consumer_lag(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the consumer lag at each run of the order loader."""
    return topics.loader_lag(inputs.read(spark, tables, "orders_raw"))


def orders_row_accounting(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile raw order counts with the valid and invalid tables, breaking down dropped rows by reason."""
    return orders.reconcile_row_counts(
        inputs.read(spark, tables, "orders_raw"), inputs.master(spark, tables)
    )


def product_master_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find missing, duplicate, multi-category and late-listed products in the master, with their order counts."""
    return orders.audit_product_master(
        inputs.read(spark, tables, "orders_raw"), inputs.master(spark, tables)
    )


def event_day_completeness(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the cumulative share of each date's silver events received by the end of that day and later days."""
    return events.day_completeness(inputs.parsed_events(spark, tables))


def topic_time_disorder(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure how far timestamps are out of order, relative to offsets, in each topic partition."""
    return topics.out_of_order_stats(inputs.union_feeds(spark, tables))


def payment_status_reversals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find payments resent with a different status, a change that silver does not reflect."""
    return payments.status_reversals(inputs.parsed_payments(spark, tables))


def topic_resend_horizon(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count, per feed, the keys whose resends would fall outside each candidate deduplication state TTL."""
    feeds = {
        "events": (inputs.parsed_events(spark, tables), EVENT_KEY),
        "payments": (inputs.parsed_payments(spark, tables), PAYMENT_KEY),
        "orders": (inputs.read(spark, tables, "order_topic"), ["msg_key"]),
    }
    reports = [
        topics.resend_horizon(*df_and_keys).select(lit(feed).alias("feed"), "*")
        for feed, df_and_keys in feeds.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def hourly_traffic_check(
    spark: SparkSession, tables: Tables, as_of: datetime | None = None
) -> DataFrame:
    """Compare hourly silver event counts with the same hour in previous weeks and flag drops and surges.

    For a live feed, pass ``as_of`` (``now`` on the command line) so that an ongoing outage is reported.
    """
    return traffic.hourly_traffic(inputs.history(spark, tables), as_of)
