"""Helpers for routing the rows of one stream to multiple output folders."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillflow.layers import Routes
from tillflow.operators.columns import cached, all_not_null
from tillflow.operators.dedup import (
    Watermark,
    resolve_dedup_markers,
    with_dedup_markers,
)
from tillflow.sources.folders import Folder
from tillflow.sources.tables import Table
from tillflow.streaming.marks import with_rewrite_check
from tillflow.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Batch,
    BatchHandler,
    start_stream,
)

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = 8

WriteListener = Callable[[str, Batch, int], None]


def count_outcomes(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("outcome").count().collect())


def append_routes(
    batch_df: DataFrame,
    counts: Mapping[str, int],
    routes: Routes,
    batch: Batch,
    on_written: WriteListener | None = None,
) -> None:
    """Append each row of a cached batch to the folder for its ``outcome``, skipping outcomes missing from ``counts``.

    Routes are processed in order. After each one, ``on_written`` is called with the outcome, batch and row count.
    """
    for outcome, folder in routes.items():
        if outcome in counts:
            routed_df = batch_df.filter(col("outcome") == outcome)
            # Rebalance to avoid writing one small file per state partition to every folder in every batch.
            # Partitioned folders already rebalance on write.
            with _concurrent_output_writers(batch_df.sparkSession):
                folder.append(
                    routed_df if folder.partition_by else routed_df.hint("rebalance"),
                    batch.write_id,
                )
        if on_written:
            on_written(outcome, batch, counts.get(outcome, 0))


def read_routes(routes: Routes) -> DataFrame:
    """Union all route folders, adding the route name as ``outcome`` and filling missing columns with null."""
    route_dfs = [
        folder.read().withColumn("outcome", lit(outcome))
        for outcome, folder in routes.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), route_dfs)


def start_deduplicated_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    handle: BatchHandler,
    checkpoint: str,
    interval: str,
    watermark: Watermark | None = None,
) -> StreamingQuery:
    """Deduplicate on ``keys``, calling ``handle`` with the first row by ``order_by`` for each new key in a batch.

    State holds only the key and ordering columns, so it stays small and other columns can change between runs.
    """

    def deduplicate_and_handle(batch_df: DataFrame, batch: Batch) -> None:
        handle(
            resolve_dedup_markers(batch_df, order_by)
            .filter("first_copy")
            .drop("first_copy"),
            batch,
        )

    marked_df = with_dedup_markers(stream_df, lit(True), keys, order_by, watermark)
    return start_stream(
        marked_df,
        deduplicate_and_handle,
        checkpoint,
        interval,
        "update",
        LARGE_STATE_SETTINGS,
    )


def start_lossless_split(
    stream_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    routes: Routes,
    checkpoint: str,
    interval: str,
    source: Folder | Table | None = None,
) -> StreamingQuery:
    """Write every row of a stream to exactly one of three ``routes``: accepted, duplicate and quarantine.

    Rows flagged ``faulty`` are quarantined and excluded from deduplication. Of the remaining rows, the first by
    ``order_by`` for each key is accepted, as is every row with a null key. No watermark is applied.

    A null flag marks a row that another job has already accepted: its key is added to the deduplication state, but
    the row is not written. If ``source`` is given, the query fails when that source is rewritten.
    """
    accepted, duplicate, quarantine = routes
    routes[accepted].create()
    is_invalid = col("faulty").eqNullSafe(True)
    is_dedup_eligible = ~is_invalid & all_not_null(*keys)
    outcome = (
        when(is_invalid, quarantine)
        .when(is_dedup_eligible & ~col("first_copy"), duplicate)
        .otherwise(accepted)
    )

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        incoming_df = resolve_dedup_markers(batch_df, order_by).filter(
            isnotnull("faulty")
        )
        with cached(incoming_df.withColumn("outcome", outcome)) as routed_df:
            append_routes(routed_df, count_outcomes(routed_df), routes, batch)

    handle = (
        with_rewrite_check(source, checkpoint, route_batch) if source else route_batch
    )
    return start_stream(
        with_dedup_markers(stream_df, is_dedup_eligible, keys, order_by),
        handle,
        checkpoint,
        interval,
        "update",
        LARGE_STATE_SETTINGS,
    )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers to avoid sorting by date, unless the session already sets a limit.

    After a rebalance, a task covers few date partitions but can hold very many rows if they compress well. A task
    with more dates than the writer limit falls back to sorting the remaining rows.
    """
    was_unset = spark.conf.get(OPEN_FILES_SETTING, None) is None
    if was_unset:
        spark.conf.set(OPEN_FILES_SETTING, _OPEN_FILES_PER_TASK)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(OPEN_FILES_SETTING)
