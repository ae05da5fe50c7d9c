"""Helpers for starting streaming queries and awaiting their termination.

Every job takes an ``interval``: a trigger interval such as ``"20 seconds"``, or ``"drain"`` to process all
available data and then stop.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.operators.columns import cached
from tillflow.session import LOCAL_CHECKPOINT_SETTINGS, is_local
from tillflow.sources.files import HadoopFileSystem
from tillflow.sources.scratch import transient_scratch

DRAIN = "drain"
NO_DELAY_INTERVAL = "0 seconds"
DEFAULT_INTERVAL = "20 seconds"

# Opt-in settings for individual jobs. Per-id or per-user state outgrows the heap, so it is stored in RocksDB,
# with changelog checkpointing to upload only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SKIP_EMPTY_BATCHES_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}

_start_lock = threading.Lock()


class Batch(NamedTuple):
    """Micro-batch metadata. ``write_id`` is stable across replays and changes with a new checkpoint."""

    number: int
    write_id: str


BatchHandler = Callable[[DataFrame, Batch], None]


def start_stream(
    stream_df: DataFrame,
    handle: BatchHandler,
    checkpoint: str,
    interval: str,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handle`` on each micro-batch. For stateful queries, it must consume the entire batch.

    Scratch tables created by the handler are cleaned up at the end of each batch.
    """
    spark = stream_df.sparkSession

    @cache
    def get_query_id() -> str:
        return (
            HadoopFileSystem(spark, checkpoint)
            .read_json(f"{checkpoint}/metadata")["id"]
            .replace("-", "")
        )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        write_id = f"{get_query_id()}_{batch_number}"
        with transient_scratch():
            handle(
                _rebind_to_session(spark, batch_df, f"batch_{write_id}"),
                Batch(batch_number, write_id),
            )

    with _start_lock, _temporary_defaults(spark, dict(settings or {})):
        return start_writer(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            checkpoint,
            interval,
        )


def start_writer(
    writer: DataStreamWriter, checkpoint: str, interval: str
) -> StreamingQuery:
    """Start a streaming query from a writer whose sink is already configured."""
    trigger = (
        {"availableNow": True} if interval == DRAIN else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def on_whole_batch(handle: BatchHandler) -> BatchHandler:
    """Cache and materialize each batch, which commits its state, and call ``handle`` only if it is non-empty."""

    def handle_cached(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            if batch_df.count():
                handle(batch_df, batch)

    return handle_cached


def wait(*queries: StreamingQuery) -> None:
    """Block until all ``queries`` terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def stopped_afterwards(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield ``query`` and stop it when the context exits."""
    try:
        yield query
    finally:
        query.stop()


def run_concurrently(*jobs: Callable[[], StreamingQuery]) -> None:
    """Start several streaming queries and wait for them. Stop all of them if any fails or cannot be started."""
    with ExitStack() as stack:
        wait(
            *[
                stack.enter_context(stopped_afterwards(start_job()))
                for start_job in jobs
            ]
        )


def _rebind_to_session(spark: SparkSession, df: DataFrame, view_name: str) -> DataFrame:
    """Rebind ``df`` to ``spark`` so writes can use AQE, which is disabled in a stateful query's cloned session."""
    df.createOrReplaceGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, so a query inherits them at startup."""
    if is_local(spark):
        num_cores = str(spark.sparkContext.defaultParallelism)
        settings = (
            settings
            | LOCAL_CHECKPOINT_SETTINGS
            | {"spark.sql.shuffle.partitions": num_cores}
        )
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
