"""Plans for processing the payment feed and reconciling it with purchases."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics.payments import (
    retry_outcomes,
    find_unmatched_payments,
    find_unreconciled_days,
)
from tillflow.feeds.events import silver_events
from tillflow.feeds.payments import silver_payments
from tillflow.layers import payment_routes
from tillflow.plans import inputs
from tillflow.plans.inputs import Tables
from tillflow.schemas import (
    BRONZE,
    PAYMENT_METHOD_METRICS,
    PAYMENT_PAYLOAD,
    MESSAGE_POSITION,
)
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch, materialize
from tillflow.streaming import payments
from tillflow.streaming.bronze import start_bronze
from tillflow.streaming.gold import start_payment_methods
from tillflow.streaming.routing import read_routes
from tillflow.streaming.runner import DRAIN, wait


def payments_bronze_ingest(spark: SparkSession, tables: Tables) -> DataFrame:
    """Ingest the entire payment topic into a bronze folder and return its contents."""
    scratch = Scratch(spark)
    wait(
        start_bronze(
            spark,
            _payment_topic_location(tables),
            scratch.path("payment_bronze"),
            scratch.path("checkpoint"),
            DRAIN,
        )
    )
    return Folder(spark, scratch.path("payment_bronze"), BRONZE).read()


def payments_silver_split(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each parsed payment message with its routing outcome: silver, duplicate or quarantine."""
    scratch = Scratch(spark)
    wait(
        payments.start_silver_payments(
            spark,
            _payment_topic_location(tables),
            scratch.path("payments"),
            scratch.path("checkpoint"),
            DRAIN,
        )
    )
    routed_df = read_routes(payment_routes(spark, scratch.path("payments")))
    return routed_df.select(*MESSAGE_POSITION.names, "outcome", *PAYMENT_PAYLOAD.names)


def gold_payment_methods(spark: SparkSession, tables: Tables) -> DataFrame:
    """Stream the payment topic through silver and aggregate attempts, success rate and amounts by day and method."""
    scratch = Scratch(spark)
    wait(
        payments.start_silver_payments(
            spark,
            _payment_topic_location(tables),
            scratch.root,
            scratch.path("checkpoints/silver"),
            DRAIN,
        )
    )
    wait(
        start_payment_methods(
            spark,
            scratch.path("silver"),
            scratch.path("gold"),
            scratch.path("checkpoints/gold"),
            DRAIN,
        )
    )
    return Folder(spark, scratch.path("gold"), PAYMENT_METHOD_METRICS).read()


def purchase_payment_match(spark: SparkSession, tables: Tables) -> DataFrame:
    """Match each purchase in the event history to payments and label it as paid, failed or missing (no attempt)."""
    scratch = Scratch(spark)
    history_path = inputs.location(tables, "event_history")
    matches_path = scratch.path("verdicts")
    wait(
        payments.start_purchase_match(
            spark,
            history_path,
            _payment_topic_location(tables),
            matches_path,
            scratch.path("checkpoint"),
            DRAIN,
        )
    )
    return payments.read_verdicts(spark, matches_path)


def payment_failure_streaks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find streaks of three or more consecutive failed payments by the same user."""
    scratch = Scratch(spark)
    wait(
        payments.start_failure_streaks(
            spark,
            _payment_topic_location(tables),
            scratch.path("streaks"),
            scratch.path("checkpoint"),
            DRAIN,
        )
    )
    return payments.read_failure_streaks(spark, scratch.path("streaks"))


def revenue_payment_reconciliation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find users and days where purchase revenue in the event history and topic differs from the amount collected."""
    return find_unreconciled_days(
        _read_all_silver_events(spark, tables), _read_silver_payments(spark, tables)
    )


def payments_without_purchase(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find successful payments with no matching purchase in the event history or topic."""
    return find_unmatched_payments(
        _read_all_silver_events(spark, tables), _read_silver_payments(spark, tables)
    )


def payment_retry_outcomes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report which method users retry with after a failed payment, and how often the retry succeeds."""
    return retry_outcomes(materialize(_read_silver_payments(spark, tables)))


def _read_all_silver_events(spark: SparkSession, tables: Tables) -> DataFrame:
    return inputs.history(spark, tables).unionByName(
        silver_events(inputs.parsed_events(spark, tables))
    )


def _read_silver_payments(spark: SparkSession, tables: Tables) -> DataFrame:
    return silver_payments(inputs.read(spark, tables, "payment_topic"))


def _payment_topic_location(tables: Tables) -> str:
    return inputs.location(tables, "payment_topic")
