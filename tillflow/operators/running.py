"""Running aggregates that stay parallel with skewed keys or no partition key."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from tillflow.sources.scratch import materialize


class Fold(NamedTuple):
    """An aggregate over ``value`` whose partial results can be combined with ``merge``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> Fold:
    """Define a running sum, which is 0 when there are no preceding rows."""
    return Fold(value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)))


def running_max(value: Column | str) -> Fold:
    """Define a running maximum, which is null when there are no preceding rows.

    Applied to a struct that starts with the sort columns, this returns the previous row.
    """
    return Fold(value, F.max, greatest)


def running_min(value: Column | str) -> Fold:
    """Define a running minimum, which is null when there are no preceding rows."""
    return Fold(value, F.min, least)


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order: Sequence[Column | str],
    skip_ties: bool = False,
    **folds: Fold,
) -> DataFrame:
    """Add one column per fold, aggregating the preceding rows with the same ``keys``, sorted by ``order``.

    A plain window sorts all rows of a key in one task. This splits them by ``blocks``, expressions that must be
    non-decreasing in ``order``, such as offset buckets. Each block is scanned independently and merged with a
    prefix aggregate computed from one summary row per block. If there are too many summary rows, pass several
    block levels, from coarse to fine, to apply the step recursively. Keys and blocks must not be null.

    With ``skip_ties``, ``order`` must be a single integer column, and tied rows are excluded from the window frame.
    """
    levels = [f"_block_{depth}" for depth in range(len(blocks))]
    with_prefixes = _with_block_prefixes(
        rows.withColumns(dict(zip(levels, blocks))), keys, levels, folds
    )
    return _scan_blocks(with_prefixes, [*keys, *levels], order, skip_ties, folds).drop(
        *levels
    )


def with_preceding_balanced(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    skip_ties: bool = False,
    **folds: Fold,
) -> DataFrame:
    """Add running aggregates like :func:`with_preceding`, with blocks from :func:`with_range_partition_id`.

    Use this when ``order`` has no natural blocks of bounded size, such as time buckets under bursty traffic.
    """
    ranged = with_range_partition_id(rows, [*keys, *order], "_range")
    # Only a range's first key can start in an earlier range, so the broadcast has at most one row per range.
    prefixes = broadcast(_carried(ranged, keys, ["_range"], folds))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = ranged.join(prefixes, [*keys, "_range"], "left").repartitionById(
        num_partitions, "_range"
    )
    return _scan_blocks(partitioned, [*keys, "_range"], order, skip_ties, folds).drop(
        "_range"
    )


def with_range_partition_id(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Range-partition ``rows`` by ``order`` and add the partition ID as ``output_col``.

    Spark samples the data to build partitions of roughly equal size. The result is materialized so that
    later passes and task retries see the same IDs.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(output_col, spark_partition_id())
    )


def _with_block_prefixes(
    rows: DataFrame, keys: Sequence[str], levels: list[str], folds: dict[str, Fold]
) -> DataFrame:
    if not levels:
        return rows.withColumn(
            "_carried", struct(*[lit(None).alias(name) for name in folds])
        )
    return rows.join(_carried(rows, keys, levels, folds), [*keys, *levels], "left")


def _carried(
    rows: DataFrame, keys: Sequence[str], levels: list[str], folds: dict[str, Fold]
) -> DataFrame:
    """Compute each block's prefix aggregates over all earlier blocks of its key, omitting each key's first block."""
    *coarser, finest = levels
    summaries = rows.groupBy(*keys, *levels).agg(
        *[f.aggregate(f.value).alias(f"_own_{n}") for n, f in folds.items()]
    )
    block_folds = {
        name: fold._replace(value=f"_own_{name}") for name, fold in folds.items()
    }
    block_folds["_earlier_blocks"] = total(lit(1))
    summaries = _with_block_prefixes(summaries, keys, coarser, block_folds)
    prefixes = _scan_blocks(summaries, [*keys, *coarser], [finest], False, block_folds)
    return prefixes.filter(col("_earlier_blocks") > 0).select(
        *keys, *levels, struct(*folds).alias("_carried")
    )


def _scan_blocks(
    rows: DataFrame,
    block_keys: Sequence[str],
    order: Sequence[Column | str],
    skip_ties: bool,
    folds: dict[str, Fold],
) -> DataFrame:
    window = Window.partitionBy(*block_keys).orderBy(*order)
    window = (window.rangeBetween if skip_ties else window.rowsBetween)(
        Window.unboundedPreceding, -1
    )
    results = {
        name: f.merge(col("_carried")[name], f.aggregate(f.value).over(window))
        for name, f in folds.items()
    }
    return rows.withColumns(results).drop("_carried")
