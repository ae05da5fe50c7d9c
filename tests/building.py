"""Builders for small test inputs. All ids, amounts and payloads in the tests are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.schemas import BRONZE, MESSAGE

NOON = datetime(2025, 3, 3, 12)
_offsets = count()


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a UTC timestamp at the given offset from ``NOON``, which falls on a Monday."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(
    directory: str | Path, schema: StructType, rows: Iterable[tuple]
) -> None:
    """Add one Parquet file to ``directory`` atomically, so a running stream never reads a partial file."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(schema, rows), Path(directory, f".{filename}"))
    Path(directory, f".{filename}").rename(Path(directory, filename))


def event(event_id: str | None = "e", minutes: float | None = 0, **changes) -> str:
    """Build a JSON event payload from valid defaults, with field overrides from ``changes``."""
    event_time = None if minutes is None else at(minutes).isoformat() + "+00:00"
    fields = {
        "event_id": event_id,
        "user_id": 7,
        "session_id": 70,
        "event_time": event_time,
        "event_type": "purchase",
    }
    return json.dumps(fields | {"product_id": "P1", "amount": 10.0} | changes)


def order(order_id: str | None = "1", **changes) -> str:
    """Build a JSON order payload from valid defaults, with field overrides from ``changes``."""
    fields = {
        "order_id": order_id,
        "cust_id": "7",
        "region": "US",
        "product_id": "P001",
    }
    return json.dumps(fields | {"amount": "10", "quantity": "1"} | changes)


def payment_payload(payment_id: str | None = "p", **changes) -> str:
    """Build a JSON payment payload from valid defaults, with field overrides from ``changes``."""
    fields = {"payment_id": payment_id, "user_id": 7, "amount": 10.0}
    return json.dumps(
        fields | {"payment_method": "upi", "payment_status": "SUCCESS"} | changes
    )


def bronze_rows(*payloads: str | None) -> list[tuple]:
    """Build bronze rows in payload order, with offsets that increase monotonically across calls."""
    return [(payload, "feed", 0, next(_offsets), NOON) for payload in payloads]


def raw_rows(
    *payloads: str | None, load_time: str = "2025-03-03 18:00:00"
) -> list[tuple]:
    return [(None, *row, load_time, "raw-0") for row in bronze_rows(*payloads)]


def silver_row(
    event_type: str,
    minutes: float,
    user: int = 7,
    product: str = "P1",
    amount: float = 10.0,
) -> tuple:
    return (
        f"{event_type}-{user}-{minutes}",
        user,
        70,
        at(minutes),
        event_type,
        product,
        amount,
        at(minutes).date(),
    )


def send_messages(topic_dir: str, *payloads: str | None) -> None:
    """Append messages to a directory that simulates a topic."""
    rows = [
        (None, None if text is None else text.encode(), *metadata)
        for text, *metadata in bronze_rows(*payloads)
    ]
    write_rows(topic_dir, MESSAGE, rows)


def write_bronze(bronze_dir: str, *payloads: str | None) -> None:
    write_rows(bronze_dir, BRONZE, bronze_rows(*payloads))


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
