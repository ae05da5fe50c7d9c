"""Data quality checks for the payment feed. They take parsed payment messages, including duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillflow.feeds.messages import SEND_ORDER
from tillflow.feeds.payments import rejection_reason


def status_reversals(payments: DataFrame) -> DataFrame:
    """Return payments whose status differs between their first and latest valid messages. Silver keeps the first."""
    version = struct(*SEND_ORDER, "user_id", "amount", "payment_status")
    valid = payments.filter(rejection_reason().isNull())
    first_and_latest = valid.groupBy("payment_id").agg(
        F.min(version).alias("first"), F.max(version).alias("latest")
    )
    return first_and_latest.filter(
        col("first.payment_status") != col("latest.payment_status")
    ).select(
        "payment_id",
        "first.user_id",
        "first.amount",
        col("first.payment_status").alias("kept_status"),
        col("latest.payment_status").alias("latest_status"),
        col("first.msg_timestamp").alias("first_sent_at"),
        col("latest.msg_timestamp").alias("reversed_at"),
    )
