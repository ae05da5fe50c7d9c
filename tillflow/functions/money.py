"""Monetary sums that are independent of row order.

Amounts are doubles, and floating-point addition is not associative. Doubles add integers exactly up to 2**53,
so totals are accumulated in cents. Unlike decimals, doubles stay fixed-width in aggregation buffers and
propagate NaN and Infinity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when


def cents(amount: Column) -> Column:
    """Convert ``amount`` to cents: an exact integer for up to two decimal places, otherwise left unrounded."""
    rounded_cents = rint(amount * 100)
    return when(rounded_cents / 100 == amount, rounded_cents).otherwise(amount * 100)


def from_cents(total_cents: Column) -> Column:
    """Convert cents to an amount, removing floating-point noise before rounding half up to two decimal places."""
    return F.round(F.round(total_cents, 6)) / 100


def money_sum(amount: Column | str) -> Column:
    """Return the sum of ``amount`` rounded half up to two decimal places, or null if all values are null."""
    return from_cents(F.sum(cents(col(amount) if isinstance(amount, str) else amount)))


def amount_if(condition: Column) -> Column:
    """Return the ``amount`` column where ``condition`` is true, otherwise 0."""
    return when(condition, col("amount")).otherwise(0.0)
