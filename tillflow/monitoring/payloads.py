"""Data contract and schema drift reports for payloads. Both take bronze rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillflow.operators.payloads import json_type, with_json_members
from tillflow.schemas import DOUBLE, EVENT_PAYLOAD, INT, TEXT


def contract_violations(
    bronze: DataFrame, schema: StructType = EVENT_PAYLOAD
) -> DataFrame:
    """Count conforming messages and each type of violation for every field required by ``schema``."""
    messages = with_json_members(bronze.select("raw_event"), "raw_event")
    # The outer explode emits one row per JSON member, or a row of nulls for a message with no members.
    members = messages.select(
        isnotnull("members").alias("readable"), posexplode_outer("members")
    )
    name, value = col("key"), col("value")
    counts = members.groupBy(
        "readable",
        (coalesce("pos", lit(0)) == 0).alias("opens_message"),
        when(name.isin(schema.names), name).alias("name"),
        json_type(value).alias("json_type"),
        when(schema_of_variant(value) == "BIGINT", value.try_cast("int"))
        .isNotNull()
        .alias("is_int"),
    ).count()
    return counts.agg(
        array(*map(_aggregate_field_violations, schema)).alias("report")
    ).select(inline("report"))


def schema_drift(bronze: DataFrame) -> DataFrame:
    """Report each top-level JSON key and type per ``feed``, with its count and first and last seen timestamps."""
    members = with_json_members(bronze, "raw_event").select(
        "feed", "msg_timestamp", explode("members")
    )
    return members.groupBy(
        "feed",
        col("key").alias("member_name"),
        json_type(col("value")).alias("json_type"),
    ).agg(
        count("*").alias("messages"),
        F.min("msg_timestamp").alias("first_seen"),
        F.max("msg_timestamp").alias("last_seen"),
    )


def _aggregate_field_violations(field: StructField) -> Column:
    """Aggregate the grouped JSON member counts into the report row for ``field``."""

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    actual_type = col("json_type")
    is_field = col("name") == field.name
    is_first_row = col("opens_message")
    type_matches = {
        TEXT: actual_type == "string",
        DOUBLE: actual_type == "number",
        INT: col("is_int"),
    }[field.dataType]
    return struct(
        lit(field.name).alias("field_name"),
        count_where(is_first_row & ~col("readable")).alias("unreadable"),
        (count_where(is_first_row & col("readable")) - count_where(is_field)).alias(
            "absent"
        ),
        count_where(is_field & (actual_type == "null")).alias("null_valued"),
        count_where(is_field & (actual_type != "null") & ~type_matches).alias(
            "wrong_type"
        ),
        count_where(is_field & type_matches).alias("conforming"),
    )
