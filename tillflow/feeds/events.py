"""Shopper events: views, cart additions and purchases."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    isnull,
    lower,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tillflow.feeds.messages import SEND_ORDER
from tillflow.functions.times import parse_iso_time, utc_date
from tillflow.operators.columns import all_of, conform_to_schema, with_computed_once
from tillflow.operators.dedup import Watermark, first_per_key
from tillflow.operators.payloads import with_json_fields
from tillflow.schemas import EVENT_PAYLOAD, INT, SILVER_EVENT, TEXT, build_schema

# Event types emitted by the shop.
VIEW, CART, PURCHASE = EVENT_TYPES = ("view", "add_to_cart", "purchase")
# Deduplication key: a message that matches an earlier one on these fields is a redelivery.
EVENT_KEY = ("event_id", "event_time")


class EventSchema(NamedTuple):
    """An event schema version and the optional fields, as Spark DDL, that it adds to the seven base fields."""

    version: int
    added: str = ""

    @staticmethod
    def parse(text: str) -> "EventSchema":
        """Parse a known version such as ``2``, or a custom one with DDL, such as ``3:channel string, rating int``."""
        version, _, ddl = text.partition(":")
        known_schemas = {
            schema.version: schema for schema in (EVENT_SCHEMA_V1, EVENT_SCHEMA_V2)
        }
        if not ddl and int(version) not in known_schemas:
            raise ValueError(f"name the members of version {version}")
        return EventSchema(int(version), ddl) if ddl else known_schemas[int(version)]

    def added_fields(self) -> StructType:
        return StructType.fromDDL(self.added) if self.added else build_schema()

    def silver_layout(self) -> StructType:
        """Return the silver schema. Version 1 rows have no ``schema_version`` column, so it reads as null for them."""
        if self == EVENT_SCHEMA_V1:
            return SILVER_EVENT
        return build_schema(
            SILVER_EVENT[:-1],
            build_schema(schema_version=INT),
            self.added_fields(),
            SILVER_EVENT[-1:],
        )


EVENT_SCHEMA_V1 = EventSchema(1)
EVENT_SCHEMA_V2 = EventSchema(
    2,
    "channel string, gift boolean, coupons array<string>, referrer struct<user_id: int, amount: double>",
)


def is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def parse_events(bronze: DataFrame, schema: EventSchema = EVENT_SCHEMA_V1) -> DataFrame:
    """Parse the JSON in ``raw_event`` and add the typed event fields, ``event_date`` and ``readable``."""
    parsed = with_json_fields(
        bronze, "raw_event", build_schema(EVENT_PAYLOAD, schema.added_fields())
    )
    with_event_time = with_computed_once(
        parsed, event_time=parse_iso_time(col("event_time"))
    )
    return with_event_time.withColumn("event_date", utc_date("event_time"))


def is_valid_event() -> Column:
    """Return true for a valid event, false if a check fails, or null if the only problem is a null amount or type."""
    return all_of(
        [
            isnotnull("event_id"),
            isnotnull("user_id"),
            col("amount") >= 0,
            col("event_type").isin(*EVENT_TYPES),
        ]
    )


def layer() -> Column:
    """Return the event's destination: ``silver``, ``quarantine``, or ``unrouted`` if validation evaluates to null."""
    return (
        when(is_valid_event(), "silver")
        .when(~is_valid_event(), "quarantine")
        .otherwise("unrouted")
    )


def rejection_reason() -> Column:
    """Return the first validation error for a parsed event, or null if it is valid."""
    error_conditions = {
        "malformed_json": ~col("readable"),
        "null_event_id": isnull("event_id"),
        "null_user_id": isnull("user_id"),
        "null_amount": isnull("amount"),
        "negative_amount": col("amount") < 0,
        "null_event_type": isnull("event_type"),
        "unknown_event_type": ~col("event_type").isin(*EVENT_TYPES),
    }
    return coalesce(
        *[when(condition, reason) for reason, condition in error_conditions.items()]
    )


def deduplicate_events(
    events: DataFrame, watermark: Watermark | None = None
) -> DataFrame:
    """Keep the earliest message for each event key, whether or not the event is valid."""
    deduplicated = first_per_key(
        events.select(*EVENT_PAYLOAD.names, *SEND_ORDER),
        EVENT_KEY,
        SEND_ORDER,
        watermark,
    )
    return deduplicated.withColumn("event_date", utc_date("event_time"))


def silver_events(events: DataFrame) -> DataFrame:
    """Deduplicate parsed events, then return the valid ones in the silver schema."""
    return conform_to_schema(
        deduplicate_events(events).filter(is_valid_event()), SILVER_EVENT
    )


def repair_events(events: DataFrame) -> DataFrame:
    """Apply safe fixes to parsed events: trim and lowercase the type, and cast quoted user ids and amounts."""
    string_fields = from_json("raw_event", build_schema(user_id=TEXT, amount=TEXT))
    user_id = col("_texts.user_id")
    amount = col("_texts.amount")
    repairs = {
        "event_type": lower(trim("event_type")),
        "user_id": coalesce(
            "user_id", when(user_id.rlike(r"^\d+\z"), user_id.try_cast("int"))
        ),
        "amount": coalesce(
            "amount", when(amount.rlike(r"^\d+(\.\d+)?\z"), amount.try_cast("double"))
        ),
    }
    return (
        with_computed_once(events, _texts=when(col("readable"), string_fields))
        .withColumns(repairs)
        .drop("_texts")
    )
