"""Failure risk model for payment attempts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, pmod, struct, unix_micros, when

from tillflow.feeds.payments import PAYMENT_METHODS, succeeded
from tillflow.functions.numbers import is_finite
from tillflow.functions.times import HOUR, MICROS, start_of_day, time_bucket
from tillflow.models.classifier import predict_held_out
from tillflow.operators.running import running_max, total, with_preceding_balanced
from tillflow.sources.scratch import materialize


def predict_failure_risk(payments: DataFrame, train_before: date) -> DataFrame:
    """Predict the failure probability of silver payments on or after ``train_before``, training on earlier ones.

    Features are derived from the payment method, amount, hour of day, and the user's strictly earlier attempts.
    """
    attempts = payments.select(
        "payment_id",
        "payment_method",
        "amount",
        (~succeeded()).alias("failed"),
        "user_id",
        "msg_timestamp",
        unix_micros("msg_timestamp").alias("at"),
    )
    with_history = with_preceding_balanced(
        attempts,
        keys=["user_id"],
        order=["at"],
        skip_ties=True,
        earlier_attempts=total(lit(1)),
        earlier_failures=total(col("failed").cast("int")),
        previous=running_max(struct("at", "failed", "amount")),
    )
    is_training = col("msg_timestamp") < start_of_day(train_before)
    scored = predict_held_out(
        materialize(with_history), _features(), "failed", is_training
    )
    return scored.select(
        "payment_id", "payment_method", "amount", "failed", "probability"
    )


def _features() -> list[Column]:
    hour_of_day = pmod(time_bucket("msg_timestamp", HOUR), lit(24))
    has_recent_failure = col("previous.failed") & (
        col("at") - col("previous.at") < HOUR * MICROS
    )
    # NaN and Infinity pass amount validation but must not reach the optimizer.
    has_finite_amount = is_finite(col("amount"))
    return [
        *[col("payment_method") == method for method in PAYMENT_METHODS[1:]],
        *[hour_of_day == hour for hour in range(1, 24)],
        when(has_finite_amount, F.round(log1p("amount"), 1)).otherwise(0.0),
        ~has_finite_amount,
        F.round((col("earlier_failures") + 1) / (col("earlier_attempts") + 5), 1),
        (has_recent_failure & (col("previous.amount") == col("amount"))).eqNullSafe(
            True
        ),
    ]
