"""Streaming jobs for orders. They are meant to be scheduled, so by default they process the available data and stop.

``raw`` and ``master`` are table names or, if they contain a slash, Parquet paths. An existing target ``table``
is appended to in its current format; otherwise it is created in ``file_format``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillflow.feeds import orders
from tillflow.feeds.messages import MESSAGE_ID, to_raw
from tillflow.layers import (
    LOADED_POSITION,
    product_check_routes,
    released_orders_folder,
    strict_order_routes,
)
from tillflow.schemas import (
    INT,
    INVALID_ORDER,
    LONG,
    ORDER_PAYLOAD,
    PRODUCT_MASTER,
    RAW_ORDER,
    TEXT,
    TIMESTAMP,
    TYPED_ORDER,
    VALID_ORDER,
    build_schema,
)
from tillflow.sources.folders import Folder
from tillflow.sources.tables import Table, open_dataset
from tillflow.sources.topics import open_topic
from tillflow.sources.upsert import upsert
from tillflow.streaming.marks import with_rewrite_check
from tillflow.streaming.routing import start_deduplicated_stream, start_lossless_split
from tillflow.streaming.runner import DRAIN, Batch, on_whole_batch, start_stream

_VERSION_ORDER = ("updated_at", *MESSAGE_ID, "load_time")
# Order ids increase over time, so a batch touches only a few of the 1,024 range partitions of the 32-bit id space.
_ID_RANGE_BITS = 22
CURRENT_ORDER = build_schema(
    TYPED_ORDER,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    msg_partition=INT,
    msg_offset=LONG,
    load_time=TEXT,
    id_range=INT,
)


def current_orders(spark: SparkSession, target: str) -> Folder:
    return Folder(spark, target, CURRENT_ORDER, "id_range")


def start_raw_orders(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoints: str,
    job_id: str,
    interval: str = DRAIN,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Ingest the order topic into a raw table, adding the load time and job id to each message."""
    target = Table(spark, table).accept(RAW_ORDER, file_format)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not batch_df.isEmpty():
            target.append(to_raw(batch_df, job_id), batch.write_id)

    return start_stream(
        open_topic(spark, topic).stream(in_parts=True),
        write_batch,
        target.checkpoint(checkpoints),
        interval,
    )


def start_valid_orders(
    spark: SparkSession,
    raw: str,
    master: str,
    table: str,
    checkpoints: str,
    job_id: str,
    interval: str = DRAIN,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append the first valid record of each order to the valid table, if its product is in the product master."""
    target = Table(spark, table).accept(VALID_ORDER, file_format)

    @on_whole_batch
    def write_batch(deduplicated_df: DataFrame, batch: Batch) -> None:
        target.append(
            orders.to_valid(
                deduplicated_df, _read_product_master(spark, master), job_id
            ),
            batch.write_id,
        )

    valid_df = orders.get_lenient_orders(_open_raw_orders(spark, raw).stream())
    checkpoint = target.checkpoint(checkpoints)
    return start_deduplicated_stream(
        valid_df, orders.ORDER_KEY, orders.LOAD_ORDER, write_batch, checkpoint, interval
    )


def start_invalid_orders(
    spark: SparkSession,
    raw: str,
    master: str,
    table: str,
    checkpoints: str,
    interval: str = DRAIN,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Append raw orders that fail validation and have no known product to the invalid table."""
    target = Table(spark, table).accept(INVALID_ORDER, file_format)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.append(
            orders.to_invalid(batch_df, _read_product_master(spark, master)),
            batch.write_id,
        )

    source = _open_raw_orders(spark, raw)
    checkpoint = target.checkpoint(checkpoints)
    stream_df = source.stream(in_parts=True).select("msg_value", "load_time", "job_id")
    return start_stream(
        stream_df,
        with_rewrite_check(source, checkpoint, write_batch),
        checkpoint,
        interval,
    )


def start_strict_orders(
    spark: SparkSession,
    raw: str,
    master: str,
    target: str,
    checkpoint: str,
    interval: str = DRAIN,
) -> StreamingQuery:
    """Route every raw order to valid, duplicate or quarantine. Quarantined orders keep their error codes and payload."""
    source = _open_raw_orders(spark, raw)
    # A replayed load produces identical rows, so use the file path and row index as a tiebreaker.
    raw_df = source.stream().withColumn(
        "copy", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    is_invalid = orders.has_validation_errors()
    flagged_df = orders.to_typed_orders(
        orders.with_validation_errors(
            orders.parse_orders(raw_df), _read_product_master(spark, master)
        )
    ).select(
        *LOADED_POSITION.names,
        *TYPED_ORDER.names,
        "copy",
        "reasons",
        is_invalid.alias("faulty"),
        when(is_invalid, col("msg_value")).alias("msg_value"),
    )
    routes = strict_order_routes(spark, target)
    order_by = [*orders.LOAD_ORDER, "copy"]
    # Released orders have a null load time, so they sort first and later records with the same key are duplicates.
    released_df = (
        released_orders_folder(spark, routes["quarantine"].path)
        .create()
        .stream()
        .withColumn("copy", lit(0))
    )
    flagged_df = flagged_df.unionByName(
        released_df.select("order_id", *MESSAGE_ID, "copy"), allowMissingColumns=True
    )
    return start_lossless_split(
        flagged_df, orders.ORDER_KEY, order_by, routes, checkpoint, interval, source
    )


def start_current_orders(
    spark: SparkSession,
    raw: str,
    master: str,
    target: str,
    checkpoint: str,
    interval: str = DRAIN,
) -> StreamingQuery:
    """Maintain a table of each order's latest valid version by upserting corrections as they arrive."""
    table = current_orders(spark, target)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        timestamp_cols = {
            "created_at": col("msg_timestamp"),
            "updated_at": col("msg_timestamp"),
        }
        versions = orders.get_strict_orders(
            batch_df, _read_product_master(spark, master)
        ).withColumns(timestamp_cols)
        upsert(table, versions, _get_latest_versions, batch.write_id)

    return start_stream(
        _open_raw_orders(spark, raw).stream(in_parts=True),
        upsert_batch,
        checkpoint,
        interval,
    )


def start_product_check(
    spark: SparkSession,
    raw: str,
    master: str,
    target: str,
    checkpoint: str,
    interval: str = DRAIN,
) -> StreamingQuery:
    """Split orders into matched and unmatched using a per-batch snapshot of the product master."""
    routes = product_check_routes(spark, target)
    # Both writes of a batch must use the same snapshot, even if the master is replaced or the job fails between them.
    master_snapshot = Folder(
        spark, f"{checkpoint}/master_seen", build_schema(product_id=TEXT)
    )

    @on_whole_batch
    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not routes["matched"].has_write(batch.write_id):
            master_snapshot.replace(
                _read_product_master(spark, master).select("product_id")
            )
        products = master_snapshot.read()
        routes["matched"].append(
            batch_df.join(products, "product_id", "left_semi"), batch.write_id
        )
        routes["unmatched"].append(
            batch_df.join(products, "product_id", "left_anti"), batch.write_id
        )

    source = _open_raw_orders(spark, raw)
    parsed_df = orders.parse_order_fields(source.stream(in_parts=True))
    stream_df = parsed_df.select(*LOADED_POSITION.names, *ORDER_PAYLOAD.names)
    return start_stream(
        stream_df,
        with_rewrite_check(source, checkpoint, route_batch),
        checkpoint,
        interval,
    )


def _open_raw_orders(spark: SparkSession, raw: str) -> Folder | Table:
    return open_dataset(spark, raw, RAW_ORDER)


def _read_product_master(spark: SparkSession, master: str) -> DataFrame:
    return open_dataset(spark, master, PRODUCT_MASTER).read()


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    non_key_cols = [name for name in TYPED_ORDER.names if name != "order_id"]
    latest_df = versions.groupBy("order_id").agg(
        F.min("created_at").alias("created_at"),
        F.max(struct(*_VERSION_ORDER, *non_key_cols)).alias("latest"),
    )
    id_range = shiftright("order_id", _ID_RANGE_BITS).alias("id_range")
    return latest_df.select("order_id", "created_at", "latest.*", id_range)
