"""Numeric parsing for untrusted strings. Surrounding ASCII whitespace is ignored and invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_INTEGER = r"^\s*[+-]?\d+\s*\z"
_DECIMAL = (
    r"^\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*\z"
)


def to_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """Parse a decimal, NaN or Infinity. Unlike a plain cast, this rejects Java literals such as ``3d`` or ``0x1p3``."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark treats as greater than infinity."""
    return F.abs(number) < float("inf")
