"""Deterministic deduplication that keeps the first row per key.

``dropDuplicates`` keeps whichever row reaches a task first and, in a stream, shuffles every duplicate of a key to
one task. An aggregation selects the same row in every run and combines duplicates before the shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    lag,
    lit,
    struct,
    timestamp_millis,
    when,
)

from tillflow.operators.columns import with_computed_once


class Watermark(NamedTuple):
    """Watermark settings: a row is late if ``time``, which must be a key, lags its maximum by ``seconds`` or more."""

    time: str
    seconds: int


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    watermark: Watermark | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys compare equal.

    Streams must run in update mode and emit each key only in the batch where it first appears. With a
    ``watermark``, late rows are dropped and expired keys are evicted from state; without one, state is unbounded.
    """
    value_cols = [name for name in df.columns if name not in keys and name not in order]
    first_row = F.min(struct(*order, *value_cols)).alias("_first")
    deduped = (
        _detect_new_keys(df, keys, first_row, watermark)
        if df.isStreaming
        else df.groupBy(*keys).agg(first_row)
    )
    return deduped.select(
        *[name if name in keys else f"_first.{name}" for name in df.columns]
    )


def with_dedup_markers(
    stream: DataFrame,
    eligible: Column,
    keys: Sequence[str],
    order: Sequence[str],
    watermark: Watermark | None = None,
) -> DataFrame:
    """Return all rows of a stream, plus a marker row identifying the first ``eligible`` row of each new key.

    Use this in jobs that must retain duplicates. Rows with equal ``order`` values must be identical; only ``order``
    and ``keys`` go into the state store. :func:`resolve_dedup_markers` converts each batch back to plain rows.
    """
    # Rows and markers reuse one shuffle, so the source is read and parsed once. The partitioning is unaffected
    # by key skew and matches the one needed to resolve the markers.
    other_cols = {name: col(name) for name in stream.columns if name not in order}
    df = with_computed_once(stream.repartition(*order), **other_cols)
    first_rows = first_per_key(
        df.filter(eligible).select(*keys, *order), keys, order, watermark
    )
    markers = first_rows.select(*order, lit(True).alias("_claim")).repartition(*order)
    # Fresh aliases stop the union from renaming attributes below the shuffle, which would prevent exchange reuse.
    data_rows = df.select(
        *[col(name).alias(name) for name in df.columns], lit(False).alias("_claim")
    )
    return data_rows.unionByName(markers, allowMissingColumns=True)


def resolve_dedup_markers(batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Set ``first_copy`` on one row per marker in a :func:`with_dedup_markers` batch, then drop the markers."""
    is_first_copy = lag("_claim", default=False).over(
        Window.partitionBy(*order).orderBy(desc("_claim"))
    )
    return (
        batch.withColumn("first_copy", is_first_copy)
        .filter(~col("_claim"))
        .drop("_claim")
    )


def _detect_new_keys(
    stream: DataFrame, keys: Sequence[str], first: Column, watermark: Watermark | None
) -> DataFrame:
    if watermark:
        # Spark's watermark starts at the Unix epoch, so a zero timestamp would be late even in the first batch.
        event_time = col(watermark.time)
        min_time = timestamp_millis(lit(1))
        clamped = stream.withColumn(
            "_clock", when(event_time < min_time, min_time).otherwise(event_time)
        )
        stream = clamped.withWatermark("_clock", f"{watermark.seconds} seconds")
        keys = [*keys, "_clock"]
    # Processing time is constant within a micro-batch and is restored when the batch is replayed.
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new_key = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return timestamped.groupBy(*keys).agg(first, is_new_key).filter("_is_new")
