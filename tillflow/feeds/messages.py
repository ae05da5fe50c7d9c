"""Message envelope handling shared by all feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from tillflow.functions.times import load_time_now
from tillflow.operators.columns import conform_to_schema
from tillflow.operators.payloads import with_json_fields
from tillflow.schemas import BRONZE, RAW_ORDER, TEXT, build_schema

# Partition and offset uniquely identify a message; prepending the timestamp gives the sort key within a topic.
MESSAGE_ID = ("msg_partition", "msg_offset")
SEND_ORDER = ("msg_timestamp", *MESSAGE_ID)

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def to_bronze(messages: DataFrame) -> DataFrame:
    """Convert messages to the bronze schema: the payload as a string in ``raw_event``, plus message metadata."""
    return conform_to_schema(
        messages.withColumnRenamed("msg_value", "raw_event"), BRONZE
    )


def extract_user_id(bronze: DataFrame) -> DataFrame:
    """Return each message's partition, offset and top-level ``user_id`` as a string, for any feed or JSON type."""
    parsed = with_json_fields(bronze, "raw_event", build_schema(user_id=TEXT))
    return parsed.select(*MESSAGE_ID, col("user_id").alias("user_id_text"))


def to_raw(messages: DataFrame, job_id: str) -> DataFrame:
    """Cast the key and payload to strings, and add the current load time and the job id as audit columns."""
    return conform_to_schema(
        messages.withColumns({"load_time": load_time_now(), "job_id": lit(job_id)}),
        RAW_ORDER,
    )


def to_records(
    df: DataFrame, topic: str, columns: Sequence[str], key: Column | None = None
) -> DataFrame:
    """Build one outgoing record per row, serializing ``columns`` as JSON with nulls included and UTC timestamps."""
    return df.select(
        lit(topic).alias("topic"),
        (lit(None) if key is None else key)
        .cast("string")
        .cast("binary")
        .alias("msg_key"),
        to_json(struct(*columns), _JSON_WRITE_OPTIONS)
        .cast("binary")
        .alias("msg_value"),
    )
