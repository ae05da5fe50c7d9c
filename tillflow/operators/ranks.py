"""Exact ranks and medians without shuffling a whole group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from tillflow.operators.running import total, with_preceding_balanced


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows ``equal`` to and ``below`` each distinct number in ``value_col``, per group."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("equal"))
    return with_preceding_balanced(counts, keys, [value_col], below=total("equal"))


def medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``size`` and the exact ``median`` of ``value_col``, which must not contain nulls."""
    sizes = df.groupBy(*keys).agg(count("*").alias("size"))

    def value_at(index: Column) -> Column:
        return F.max(when(col("below") <= floor(index), col(value_col)))

    median = (value_at((col("size") - 1) / 2) + value_at(col("size") / 2)) / 2
    return (
        value_ranks(df, keys, value_col)
        .join(sizes, list(keys))
        .groupBy(*keys, "size")
        .agg(median.alias("median"))
    )
