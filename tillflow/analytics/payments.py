"""Metrics for silver payments and reconciliation against purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from tillflow.feeds.events import PURCHASE, is_event_type
from tillflow.feeds.messages import SEND_ORDER
from tillflow.feeds.payments import succeeded
from tillflow.functions.money import amount_if, cents, from_cents, money_sum
from tillflow.functions.times import MINUTE, add_seconds, utc_date
from tillflow.operators.look_ahead import look_ahead
from tillflow.operators.running import with_range_partition_id

PAYMENT_WINDOW_SECONDS = 15 * MINUTE


def method_metrics(payments: DataFrame) -> DataFrame:
    """Aggregate attempts, successes, and collected and declined amounts by date and payment method."""
    return payments.groupBy("payment_date", "payment_method").agg(
        count("*").alias("attempts"),
        count_if(succeeded()).alias("successes"),
        (count_if(succeeded()) / count("*")).alias("success_rate"),
        money_sum(amount_if(succeeded())).alias("collected"),
        money_sum(amount_if(~succeeded())).alias("declined"),
    )


def match_purchases(purchases: DataFrame, attempts: DataFrame) -> DataFrame:
    """Label each distinct purchase as paid, failed or missing, based on payment attempts in the next 15 minutes.

    Attempts are matched on user and amount, and both inputs use ``event_time`` as their timestamp. One attempt may
    match multiple purchases.
    """
    success_id = when(succeeded(), col("payment_id"))
    matched = look_ahead(
        purchases,
        attempts,
        ["user_id", "amount"],
        "event_time",
        PAYMENT_WINDOW_SECONDS,
        success_id,
    )
    status = (
        when(isnotnull("picked"), "paid")
        .when(col("followers") > 0, "failed")
        .otherwise("missing")
    )
    return matched.select(
        *purchases.columns,
        col("followers").alias("attempts"),
        status.alias("match_status"),
        col("picked.value").alias("payment_id"),
        col("picked.time").alias("paid_at"),
    )


def find_unmatched_payments(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Return successful payments with no purchase for the same user and amount in the preceding 15 minutes."""
    purchases = events.filter(is_event_type(PURCHASE) & isnotnull("event_time"))
    successful_payments = payments.filter(succeeded()).select(
        "payment_id",
        "user_id",
        "amount",
        "payment_method",
        col("msg_timestamp").alias("paid_at"),
        add_seconds("msg_timestamp", -PAYMENT_WINDOW_SECONDS).alias("event_time"),
    )
    joined = look_ahead(
        successful_payments,
        purchases,
        ["user_id", "amount"],
        "event_time",
        PAYMENT_WINDOW_SECONDS,
    )
    return (
        joined.filter(col("followers") == 0)
        .select(*successful_payments.columns)
        .drop("event_time")
    )


def retry_outcomes(payments: DataFrame) -> DataFrame:
    """Count failures and successful retries by failed payment method and retry method.

    A retry is the first strictly later attempt with the same user and amount within 15 minutes. Failures with no
    retry have a null ``retry_method``.
    """
    join_keys = ["user_id", "amount"]
    failures = payments.filter(~succeeded()).select(
        *join_keys, "payment_id", "payment_method", "msg_timestamp"
    )
    retry = struct(
        col("payment_method").alias("retry_method"), succeeded().alias("worked")
    )
    outcomes = look_ahead(
        failures,
        payments,
        join_keys,
        "msg_timestamp",
        PAYMENT_WINDOW_SECONDS,
        retry,
        skip_ties=True,
    )
    outcomes = outcomes.select(
        col("payment_method").alias("failed_method"), "picked.value.*"
    )
    by_method_pair = outcomes.groupBy("failed_method", "retry_method")
    return by_method_pair.agg(
        count("*").alias("failures"), count_if("worked").alias("recovered")
    )


def update_failure_streaks(open_streaks: DataFrame, payments: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures in ``payments``, continuing from each user's row in ``open_streaks``.

    A streak is ``recovered`` if a success follows it. To avoid skew, streaks are first computed within equal-sized
    range partitions, which spreads a hot key across tasks even for a short burst. Only a user's first and last
    streak in a partition can cross its boundaries, so only those are merged in the second pass.
    """
    is_failure = ~succeeded()
    failed_at = when(is_failure, col("msg_timestamp"))
    attempts = payments.select(
        "user_id",
        struct(*SEND_ORDER).alias("place"),
        col("payment_id").alias("first_payment_id"),
        failed_at.alias("started_at"),
        failed_at.alias("ended_at"),
        is_failure.cast("long").alias("failures"),
        cents(amount_if(is_failure)).alias("failed_cents"),
        succeeded().alias("recovered"),
    )
    is_complete = (col("run") > 0) & col("recovered")
    partitioned = with_range_partition_id(attempts, ["user_id", "place"], "block")
    partial_streaks = _merge_partial_streaks(partitioned).withColumn(
        "block", when(is_complete, col("block"))
    )
    # Open streaks have a null block and place, so they sort first.
    streaks = _merge_partial_streaks(
        partial_streaks.unionByName(open_streaks, allowMissingColumns=True)
    )
    return streaks.filter(col("failures") > 0).drop("block", "place", "run")


def find_unreconciled_days(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each user and date where the deduplicated purchase total differs from the successful payment total."""
    purchases = events.filter(is_event_type(PURCHASE) & isnotnull("event_time"))
    sales = purchases.select("event_id", "user_id", "event_time", "amount").distinct()
    sales = sales.select(
        "user_id",
        utc_date("event_time").alias("business_date"),
        "amount",
        lit(True).alias("sold"),
    )
    successful_payments = payments.filter(succeeded()).select(
        "user_id", "payment_date", "amount", lit(False)
    )
    is_sale = col("sold")
    daily_totals = (
        sales.union(successful_payments)
        .groupBy("user_id", "business_date")
        .agg(
            count_if(is_sale).alias("purchases"),
            count_if(~is_sale).alias("payments"),
            money_sum(amount_if(is_sale)).alias("revenue"),
            money_sum(amount_if(~is_sale)).alias("collected"),
        )
    )
    difference = from_cents(cents(col("revenue")) - cents(col("collected")))
    return daily_totals.withColumn("difference", difference).filter(
        col("difference") != 0
    )


def _merge_partial_streaks(partial_streaks: DataFrame) -> DataFrame:
    """Merge partial streaks per user and block, splitting after each success. ``run`` counts preceding successes."""
    preceding = (
        Window.partitionBy("user_id", "block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = partial_streaks.withColumn("run", count_if("recovered").over(preceding))
    first_attempt = F.min(struct("place", "first_payment_id"))
    return numbered.groupBy("user_id", "block", "run").agg(
        first_attempt["place"].alias("place"),
        first_attempt["first_payment_id"].alias("first_payment_id"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("failures").alias("failures"),
        F.sum("failed_cents").alias("failed_cents"),
        bool_or("recovered").alias("recovered"),
    )
