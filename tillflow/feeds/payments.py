"""Parsing, validation and deduplication for payment attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from tillflow.feeds.messages import SEND_ORDER, to_bronze
from tillflow.functions.times import utc_date
from tillflow.operators.dedup import first_per_key
from tillflow.operators.payloads import with_json_fields
from tillflow.schemas import PAYMENT_PAYLOAD, SILVER_PAYMENT

# Methods and statuses reported by the payment provider.
PAYMENT_METHODS = ("credit_card", "upi", "net_banking", "wallet")
SUCCESS, FAILED = PAYMENT_STATUSES = ("SUCCESS", "FAILED")
PAYMENT_KEY = ("payment_id",)


def succeeded() -> Column:
    return col("payment_status") == SUCCESS


def parse_payments(bronze: DataFrame) -> DataFrame:
    """Add the five typed fields, ``readable`` and ``payment_date`` (from the message time, as payloads have none)."""
    return with_json_fields(bronze, "raw_event", PAYMENT_PAYLOAD).withColumn(
        "payment_date", utc_date("msg_timestamp")
    )


def rejection_reason() -> Column:
    """Return the first validation error for a parsed payment, or null if it is valid."""
    checks = {
        "malformed_json": col("readable"),
        "null_payment_id": isnotnull("payment_id"),
        "null_user_id": isnotnull("user_id"),
        "bad_amount": col("amount") > 0,
        "unknown_method": col("payment_method").isin(*PAYMENT_METHODS),
        "unknown_status": col("payment_status").isin(*PAYMENT_STATUSES),
    }
    return coalesce(
        *[when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()]
    )


def silver_payments(messages: DataFrame) -> DataFrame:
    """Return the earliest valid message per payment id from a batch or streaming read of the payment topic."""
    valid_payments = parse_payments(to_bronze(messages)).filter(
        rejection_reason().isNull()
    )
    return first_per_key(
        valid_payments.select(*SILVER_PAYMENT.names), PAYMENT_KEY, SEND_ORDER
    )
