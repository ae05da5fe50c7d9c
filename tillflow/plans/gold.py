"""Plans that build gold tables by reading the event history as a stream of silver rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.maintenance.star import load_sales, read_sales
from tillflow.plans import inputs
from tillflow.plans.inputs import Tables
from tillflow.sources.folders import Folder
from tillflow.sources.scratch import Scratch
from tillflow.streaming import gold, shoppers
from tillflow.streaming.runner import DRAIN, wait


def gold_daily_revenue(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the purchase count and revenue per day."""
    return Folder(
        spark,
        _run_to_completion(gold.start_daily_revenue, spark, tables),
        schemas.DAILY_REVENUE,
    ).read()


def gold_product_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return view, add-to-cart and purchase counts and the total amount per product."""
    return Folder(
        spark,
        _run_to_completion(gold.start_product_metrics, spark, tables),
        schemas.PRODUCT_METRICS,
    ).read()


def gold_user_metrics(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the event count, approximate session count and spend per user."""
    return Folder(
        spark,
        _run_to_completion(gold.start_user_metrics, spark, tables),
        schemas.USER_METRICS,
    ).read()


def revenue_sliding_windows(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate traffic and revenue over one-hour windows that slide every 15 minutes."""
    return Folder(
        spark,
        _run_to_completion(gold.start_revenue_windows, spark, tables),
        schemas.REVENUE_WINDOWS,
    ).read()


def user_activity_sessions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sessionize each user's events by inactivity gap."""
    return shoppers.read_sessions(
        spark, _run_to_completion(shoppers.start_sessions, spark, tables)
    )


def abandoned_carts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return add-to-cart events with no matching purchase in the following hour."""
    return shoppers.read_abandoned_carts(
        spark, _run_to_completion(shoppers.start_abandoned_carts, spark, tables)
    )


def gold_sales_star(spark: SparkSession, tables: Tables) -> DataFrame:
    """Load purchases and valid orders as facts and join them to the product, customer and date dimensions."""
    target_path = Scratch(spark).path("star")
    load_sales(
        inputs.history(spark, tables),
        inputs.good_orders(spark, tables),
        inputs.master(spark, tables),
        target_path,
    )
    return read_sales(spark, target_path)


def _run_to_completion(
    start: Callable[..., StreamingQuery], spark: SparkSession, tables: Tables
) -> str:
    """Run a streaming job over the entire event history and return its output path."""
    scratch = Scratch(spark)
    wait(
        start(
            spark,
            inputs.location(tables, "event_history"),
            scratch.path("gold"),
            scratch.path("checkpoint"),
            DRAIN,
        )
    )
    return scratch.path("gold")
