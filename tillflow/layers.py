"""Silver folder paths, schemas and partitioning, shared by the jobs that write, read and maintain them.

A split routes rows to one folder per outcome. Lossless splits order their routes: accepted, duplicate, quarantine.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillflow.feeds.events import EVENT_SCHEMA_V1, EventSchema
from tillflow.schemas import (
    INT,
    LONG,
    ORDER_PAYLOAD,
    PAYMENT_PAYLOAD,
    MESSAGE_POSITION,
    SILVER_EVENT,
    SILVER_PAYMENT,
    TEXT,
    TIMESTAMP,
    TYPED_ORDER,
    build_schema,
)
from tillflow.sources.folders import Folder

Routes = Mapping[str, Folder]

EVENT_POINTER = build_schema(MESSAGE_POSITION, event_id=TEXT, event_time=TIMESTAMP)
LOADED_POSITION = build_schema(MESSAGE_POSITION, load_time=TEXT)
STRICT_ORDER = build_schema(LOADED_POSITION, TYPED_ORDER)
QUARANTINED_ORDER = build_schema(STRICT_ORDER, reasons=TEXT, msg_value=TEXT)


def event_folder(
    spark: SparkSession, path: str, schema: EventSchema = EVENT_SCHEMA_V1
) -> Folder:
    """Return a folder of typed events, partitioned by date."""
    return Folder(spark, path, schema.silver_layout(), "event_date")


def read_events(
    spark: SparkSession, silver: str, schema: EventSchema = EVENT_SCHEMA_V1
) -> DataFrame:
    """Read events of all versions with a single schema. Fields missing from a row's version are null."""
    events = event_folder(spark, silver, schema).existing().read()
    return (
        events
        if schema == EVENT_SCHEMA_V1
        else events.fillna(EVENT_SCHEMA_V1.version, "schema_version")
    )


def payment_folder(spark: SparkSession, path: str) -> Folder:
    """Return a folder of typed payments, partitioned by date."""
    return Folder(spark, path, SILVER_PAYMENT, "payment_date")


def silver_routes(
    spark: SparkSession,
    silver: str,
    quarantine: str,
    schema: EventSchema = EVENT_SCHEMA_V1,
) -> Routes:
    """Return the two output folders for the lenient event split, in the order each batch writes them."""
    return {
        "quarantine": event_folder(spark, quarantine, schema),
        "silver": event_folder(spark, silver, schema),
    }


def strict_event_routes(spark: SparkSession, target: str) -> Routes:
    """Return the output folders under ``target`` for the lossless event split."""
    return {
        "silver": Folder(
            spark,
            f"{target}/silver",
            build_schema(MESSAGE_POSITION, SILVER_EVENT),
            "event_date",
        ),
        "duplicate": Folder(spark, f"{target}/duplicate", EVENT_POINTER),
        "quarantine": Folder(
            spark,
            f"{target}/quarantine",
            build_schema(EVENT_POINTER, reason=TEXT, raw_event=TEXT),
        ),
    }


def repaired_events_folder(spark: SparkSession, target: str) -> Folder:
    """Return the log of repaired events added to silver under ``target``, which the split reads to track them."""
    schema = build_schema(
        msg_partition=INT, msg_offset=LONG, event_id=TEXT, event_time=TIMESTAMP
    )
    return Folder(spark, f"{target}/repaired", schema)


def payment_routes(spark: SparkSession, target: str) -> Routes:
    """Return the output folders under ``target`` for the lossless payment split."""
    schema = build_schema(MESSAGE_POSITION, PAYMENT_PAYLOAD)
    return {
        "silver": payment_folder(spark, f"{target}/silver"),
        "duplicate": Folder(spark, f"{target}/duplicate", schema),
        "quarantine": Folder(
            spark,
            f"{target}/quarantine",
            build_schema(schema, reason=TEXT, raw_event=TEXT),
        ),
    }


def strict_order_routes(spark: SparkSession, target: str) -> Routes:
    """Return the output folders under ``target`` for the lossless order split."""
    return {
        "valid": Folder(spark, f"{target}/valid", STRICT_ORDER),
        "duplicate": Folder(spark, f"{target}/duplicate", STRICT_ORDER),
        "quarantine": Folder(spark, f"{target}/quarantine", QUARANTINED_ORDER),
    }


def released_orders_folder(spark: SparkSession, quarantine: str) -> Folder:
    """Return the sibling folder of ``quarantine`` that records its ``released`` and ``superseded`` orders."""
    return Folder(
        spark,
        f"{quarantine.rstrip('/')}_released",
        build_schema(STRICT_ORDER, outcome=TEXT),
    )


def product_check_routes(spark: SparkSession, target: str) -> Routes:
    """Return the output folders under ``target`` for orders with and without a match in the product master."""
    schema = build_schema(LOADED_POSITION, ORDER_PAYLOAD)
    return {
        outcome: Folder(spark, f"{target}/{outcome}", schema)
        for outcome in ("matched", "unmatched")
    }
