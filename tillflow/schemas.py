"""Schema definitions for the feeds and all storage layers. The partition column, if any, always comes last."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and append ``columns``. A duplicate name keeps its first position and its last type."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Messages
MESSAGE_POSITION = build_schema(
    msg_partition=INT, msg_offset=LONG, msg_timestamp=TIMESTAMP
)
MESSAGE_METADATA = build_schema(build_schema(topic=TEXT), MESSAGE_POSITION)
MESSAGE = build_schema(build_schema(msg_key=BINARY, msg_value=BINARY), MESSAGE_METADATA)
BRONZE = build_schema(build_schema(raw_event=TEXT), MESSAGE_METADATA)

# Events
EVENT_PAYLOAD = build_schema(
    event_id=TEXT,
    user_id=INT,
    session_id=INT,
    event_time=TEXT,
    event_type=TEXT,
    product_id=TEXT,
    amount=DOUBLE,
)
PARSED_EVENT = build_schema(EVENT_PAYLOAD, event_time=TIMESTAMP, event_date=DATE)
SILVER_EVENT = build_schema(PARSED_EVENT, user_id=LONG, session_id=LONG)

# Payments
PAYMENT_PAYLOAD = build_schema(
    payment_id=TEXT,
    user_id=INT,
    amount=DOUBLE,
    payment_method=TEXT,
    payment_status=TEXT,
)
SILVER_PAYMENT = build_schema(MESSAGE_POSITION, PAYMENT_PAYLOAD, payment_date=DATE)

# Orders
ORDER_PAYLOAD = build_schema(
    order_id=TEXT,
    cust_id=TEXT,
    region=TEXT,
    product_id=TEXT,
    quantity=TEXT,
    amount=TEXT,
)
RAW_ORDER = build_schema(
    MESSAGE, msg_key=TEXT, msg_value=TEXT, load_time=TEXT, job_id=TEXT
)
LEGACY_RAW_ORDER = build_schema(MESSAGE, msg_key=TEXT, msg_value=TEXT, job_id=LONG)
TYPED_ORDER = build_schema(
    order_id=INT,
    customer_id=INT,
    region=TEXT,
    product_id=TEXT,
    quantity=INT,
    amount=DOUBLE,
)
VALID_ORDER = build_schema(
    build_schema(product_id=TEXT),
    TYPED_ORDER,
    load_time=TEXT,
    raw_job_id=TEXT,
    silver_load_time=TIMESTAMP,
    silver_job_id=TEXT,
)
INVALID_ORDER = build_schema(
    build_schema(product_id=TEXT),
    ORDER_PAYLOAD,
    load_time=TEXT,
    job_id=TEXT,
    amount_num=DOUBLE,
    quantity_num=INT,
)
PRODUCT_MASTER = build_schema(
    product_id=TEXT, product_name=TEXT, category=TEXT, listed_on=DATE
)

# Gold
DAILY_REVENUE = build_schema(event_date=DATE, orders=LONG, revenue=DOUBLE)
PRODUCT_METRICS = build_schema(
    product_id=TEXT,
    total_events=LONG,
    views=LONG,
    carts=LONG,
    purchases=LONG,
    revenue=DOUBLE,
)
USER_METRICS = build_schema(
    user_id=LONG, total_events=LONG, total_sessions=LONG, total_spend=DOUBLE
)
USER_SKETCHES = build_schema(event_date=DATE, total_events=LONG, users=BINARY)
REVENUE_WINDOWS = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    total_events=LONG,
    purchases=LONG,
    revenue=DOUBLE,
)
PAYMENT_METHOD_METRICS = build_schema(
    payment_date=DATE,
    payment_method=TEXT,
    attempts=LONG,
    successes=LONG,
    success_rate=DOUBLE,
    collected=DOUBLE,
    declined=DOUBLE,
)
REJECT_ALERTS = build_schema(
    hour_start=TIMESTAMP, messages=LONG, rejected=LONG, reject_rate=DOUBLE
)
